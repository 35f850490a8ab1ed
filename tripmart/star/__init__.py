"""The star schema: a trip fact table with date, time, location and payment dimensions."""
