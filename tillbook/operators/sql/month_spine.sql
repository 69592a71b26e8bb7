-- The months that the days of each request fall in.
WITH asked AS (
    SELECT *, unnest(generate_series(from_date, to_date, INTERVAL 1 DAY))::DATE AS as_of
    FROM report_requests
    WHERE kind IN ('ytd', 'mtd') AND from_date <= to_date
)
SELECT DISTINCT request_id, date_trunc('month', as_of)::DATE AS month_start,
    strftime(as_of, '%Y-%m') AS month, monthname(as_of) AS month_name
FROM asked
