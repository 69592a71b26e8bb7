-- Every kind and day, with what the archive holds for it.
WITH wanted AS (
    SELECT unnest(['ytd', 'mtd']) AS kind, as_of
    FROM (
        SELECT unnest(generate_series(DATE '2020-01-01', DATE '2020-06-18', INTERVAL 1 DAY))::DATE AS as_of
    )
), sizes AS (
    SELECT kind, as_of, count(*) AS row_count, count(DISTINCT store_code) AS store_count
    FROM snapshots
    GROUP BY ALL
)
SELECT kind, as_of, strftime(as_of, '%Y-%m') AS month,
    coalesce(row_count, 0) AS row_count,
    coalesce(store_count, 0) AS store_count,
    (SELECT max(s.as_of) FROM sizes AS s WHERE s.kind = wanted.kind AND s.as_of <= wanted.as_of)
        AS latest_available,
    kind = 'mtd' AND as_of IN (
        SELECT max(as_of) FROM sizes WHERE kind = 'mtd' GROUP BY date_trunc('month', as_of)
    ) AS closes_month
FROM wanted LEFT JOIN sizes USING (kind, as_of)
