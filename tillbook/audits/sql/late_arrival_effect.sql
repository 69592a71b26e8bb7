-- Each store month as known on the next month's first and fifth day, and in the end.
SELECT store_code, strftime(tanggal, '%Y-%m') AS month,
    sum(netsales) FILTER (landed_at::DATE <= last_day(tanggal) + 1)::DOUBLE AS netsales_day1,
    sum(netsales) FILTER (landed_at::DATE <= last_day(tanggal) + 5)::DOUBLE AS netsales_day5,
    sum(netsales)::DOUBLE AS netsales_final,
    count(*) AS row_count,
    count(*) FILTER (landed_at::DATE - tanggal > 5) AS late_rows,
    max(landed_at::DATE - tanggal)::INTEGER AS max_lag_days
FROM dated_sales
GROUP BY ALL
