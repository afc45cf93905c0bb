"""Column-level helpers: typed reads of JSON leaves, money, calendar, text."""
