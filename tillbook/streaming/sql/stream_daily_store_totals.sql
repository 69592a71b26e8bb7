-- Per store day, the distinct rows that came on time and the number of late ones.
WITH counted AS (
    SELECT DISTINCT * EXCLUDE (source_file, landed_at), true AS on_time
    FROM parsed_sales WHERE landed_at::DATE - sale_date <= 5
    UNION ALL
    SELECT * EXCLUDE (source_file, landed_at), false
    FROM parsed_sales WHERE landed_at::DATE - sale_date > 5
)
SELECT store_code, sale_date AS tanggal,
    count(*) FILTER (on_time) AS row_count,
    count(*) FILTER (NOT on_time) AS late_rows,
    sum(netsales_amount) FILTER (on_time)::DOUBLE AS netsales,
    sum(qty_amount) FILTER (on_time)::DOUBLE AS qty,
    sum(profit_amount) FILTER (on_time)::DOUBLE AS profit
FROM counted
GROUP BY store_code, sale_date
