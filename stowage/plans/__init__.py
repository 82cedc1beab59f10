"""Table definitions, schema evolution and data layout planning for writes."""
