"""Stage raw trip records: conform the schema, validate, deduplicate and add derived columns."""
