"""Readers for the landing change logs and writers for feeds and tables."""

from possum.sources.changelog import ChangeLog, TABLES, read_changes

__all__ = ["ChangeLog", "TABLES", "read_changes"]
