-- Each snapshot's fate when the store is thinned on June 19, 2020.
SELECT kind, as_of,
    CASE
        WHEN as_of >= '2020-06-14' THEN 'recent'
        WHEN as_of = month_last THEN 'month_last'
        ELSE 'expired'
    END AS outcome,
    rows_before,
    if(outcome = 'expired', 0, rows_before) AS rows_after
FROM (
    SELECT kind, as_of, count(*) AS rows_before,
        max(as_of) OVER (PARTITION BY kind, date_trunc('month', as_of)) AS month_last
    FROM snapshots
    GROUP BY kind, as_of
)
