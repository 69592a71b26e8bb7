-- Every requested day, summed afresh from the rows of the request's store.
WITH asked AS (
    SELECT *, unnest(generate_series(from_date, to_date, INTERVAL 1 DAY))::DATE AS as_of
    FROM report_requests
    WHERE kind IN ('ytd', 'mtd') AND from_date <= to_date
), windows AS (
    SELECT *, date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE AS cur_from,
        (cur_from - INTERVAL 1 YEAR)::DATE AS prev_from,
        CASE WHEN strftime(as_of, '%m-%d') <> '02-29' THEN (as_of - INTERVAL 1 YEAR)::DATE END AS prev_to
    FROM asked
)
SELECT request_id, as_of,
    sum(netsales) FILTER (tanggal BETWEEN cur_from AND as_of)::DOUBLE AS netsales_cur,
    sum(netsales) FILTER (tanggal BETWEEN prev_from AND prev_to)::DOUBLE AS netsales_prev,
    sum(qty) FILTER (tanggal BETWEEN cur_from AND as_of)::DOUBLE AS qty_cur,
    sum(qty) FILTER (tanggal BETWEEN prev_from AND prev_to)::DOUBLE AS qty_prev,
    sum(profit) FILTER (tanggal BETWEEN cur_from AND as_of)::DOUBLE AS profit_cur,
    sum(profit) FILTER (tanggal BETWEEN prev_from AND prev_to)::DOUBLE AS profit_prev
FROM windows LEFT JOIN dated_sales ON windows.store_code IS NOT DISTINCT FROM dated_sales.store_code
GROUP BY ALL
