-- Each store's net sales to date with and without the resends, where the two differ.
WITH days AS (
    SELECT unnest(generate_series(DATE '2020-03-10', DATE '2020-12-31', INTERVAL 1 DAY))::DATE AS as_of
), wanted AS (
    SELECT kind, as_of, date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE AS first_day
    FROM (SELECT unnest(['ytd', 'mtd']) AS kind, as_of FROM days)
), windows AS (
    SELECT kind, as_of, 'cur' AS side, first_day, as_of AS last_day FROM wanted
    UNION ALL
    SELECT kind, as_of, 'prev', (first_day - INTERVAL 1 YEAR)::DATE, (as_of - INTERVAL 1 YEAR)::DATE
    FROM wanted WHERE strftime(as_of, '%m-%d') <> '02-29'
), versions AS (
    SELECT 'before' AS version, store_code, tanggal, netsales FROM dated_sales
    UNION ALL
    SELECT 'after', store_code, tanggal, netsales
    FROM dated_sales ANTI JOIN dated_resends USING (store_code, tanggal)
    UNION ALL
    SELECT 'after', store_code, tanggal, netsales FROM dated_resends
), totals AS (
    SELECT kind, as_of, store_code,
        coalesce(sum(netsales) FILTER (side = 'cur' AND version = 'before'), 0) AS before_cur,
        coalesce(sum(netsales) FILTER (side = 'cur' AND version = 'after'), 0) AS after_cur,
        coalesce(sum(netsales) FILTER (side = 'prev' AND version = 'before'), 0) AS before_prev,
        coalesce(sum(netsales) FILTER (side = 'prev' AND version = 'after'), 0) AS after_prev
    FROM windows JOIN versions ON tanggal BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT kind, as_of, store_code,
    before_cur::DOUBLE AS before20, after_cur::DOUBLE AS after20,
    before_prev::DOUBLE AS before19, after_prev::DOUBLE AS after19
FROM totals
WHERE before_cur <> after_cur OR before_prev <> after_prev
