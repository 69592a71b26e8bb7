"""Data quality checks for records that aggregations would silently drop, double-count or split across groups."""
