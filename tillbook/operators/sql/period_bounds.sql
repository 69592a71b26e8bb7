-- Every requested day with its windows and labels.
WITH asked AS (
    SELECT *, unnest(generate_series(from_date, to_date, INTERVAL 1 DAY))::DATE AS as_of
    FROM report_requests
    WHERE kind IN ('ytd', 'mtd') AND from_date <= to_date
)
SELECT request_id, as_of,
    date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE AS cur_from,
    (cur_from - INTERVAL 1 YEAR)::DATE AS prev_from,
    CASE WHEN strftime(as_of, '%m-%d') <> '02-29' THEN (as_of - INTERVAL 1 YEAR)::DATE END AS prev_to,
    printf('%02d', year(as_of) % 100) AS cur_yy,
    printf('%02d', (year(as_of) - 1) % 100) AS prev_yy,
    strftime(as_of, '%Y-%m') AS month,
    monthname(as_of) AS month_name,
    'sales-' || kind || '-' || as_of AS snapshot_name
FROM asked
