-- The rows of each month's latest month-to-date snapshot.
SELECT * FROM snapshots
WHERE kind = 'mtd'
QUALIFY as_of = max(as_of) OVER (PARTITION BY date_trunc('month', as_of))
