"""Data quality gates that block bad data between layers, and audits of dropped records."""
