-- Runs of three or more months below the same month a year earlier.
WITH placed AS (
    SELECT *, 'cur' AS side, date_trunc('month', tanggal) AS month FROM dated_sales
    UNION ALL
    SELECT *, 'prev', date_trunc('month', tanggal) + INTERVAL 1 YEAR FROM dated_sales
), months AS (
    SELECT store_code, div, month,
        coalesce(sum(netsales) FILTER (side = 'cur'), 0) AS own,
        coalesce(sum(netsales) FILTER (side = 'prev'), 0) AS earlier
    FROM placed
    WHERE month BETWEEN '2020-01-01' AND '2021-03-01'
    GROUP BY ALL
), down AS (
    SELECT *,
        year(month) * 12 + month(month) - row_number() OVER (PARTITION BY store_code, div ORDER BY month)
            AS run
    FROM months
    WHERE earlier > 0 AND own < earlier
)
SELECT store_code, div,
    strftime(min(month), '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month,
    count(*)::INTEGER AS month_count, (sum(earlier) - sum(own))::DOUBLE AS shortfall,
    last_month = '2021-03' AS ongoing
FROM down
GROUP BY store_code, div, run
HAVING count(*) >= 3
