"""End-to-end jobs: read the source tables, run operators, return the result."""
