"""Reusable DataFrame operators: versioning, allocation, de-duplication,
incremental load and validation."""
