"""Additional year-over-year reports. Each aggregates the sales first and operates on the totals."""
