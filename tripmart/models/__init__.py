"""Models trained on staged trips, without sampling."""
