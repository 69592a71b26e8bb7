-- Each month against the same month a year earlier, for all stores and for comparable ones.
WITH placed AS (
    SELECT *, 'cur' AS side, strftime(tanggal, '%Y-%m') AS month FROM dated_sales
    UNION ALL
    SELECT *, 'prev', strftime(tanggal + INTERVAL 1 YEAR, '%Y-%m') FROM dated_sales
), stores AS (
    SELECT month, store_code,
        count(DISTINCT tanggal) FILTER (side = 'cur') AS days_cur,
        count(DISTINCT tanggal) FILTER (side = 'prev') AS days_prev,
        5 * least(days_cur, days_prev) >= 4 * greatest(days_cur, days_prev) AS comparable
    FROM placed
    GROUP BY month, store_code
), totals AS (
    SELECT month, directorate_code,
        coalesce(sum(netsales) FILTER (side = 'cur'), 0) AS every_cur,
        coalesce(sum(netsales) FILTER (side = 'prev'), 0) AS every_prev,
        coalesce(sum(netsales) FILTER (side = 'cur' AND comparable), 0) AS alike_cur,
        coalesce(sum(netsales) FILTER (side = 'prev' AND comparable), 0) AS alike_prev
    FROM placed LEFT JOIN stores USING (month, store_code)
    WHERE month BETWEEN '2020-01' AND '2021-03'
    GROUP BY ALL
)
SELECT month, directorate_code, every_cur::DOUBLE AS all_cur, every_prev::DOUBLE AS all_prev,
    alike_cur::DOUBLE AS comparable_cur, alike_prev::DOUBLE AS comparable_prev,
    if(alike_prev > 0, (alike_cur - alike_prev)::DOUBLE / alike_prev::DOUBLE, NULL) AS growth
FROM totals
