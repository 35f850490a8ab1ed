"""Spark jobs that build a validated star schema and data marts from monthly taxi trip files."""
