-- Every day's last 365 days, and the 365 days before them.
WITH days AS (
    SELECT unnest(generate_series(DATE '2021-01-01', DATE '2021-03-31', INTERVAL 1 DAY))::DATE AS as_of
), windows AS (
    SELECT as_of, 'cur' AS side, as_of - 364 AS first_day, as_of AS last_day FROM days
    UNION ALL
    SELECT as_of, 'prev', as_of - 729, as_of - 365 FROM days
)
SELECT as_of, store_code, div,
    sum(netsales) FILTER (side = 'cur')::DOUBLE AS netsales_cur,
    sum(netsales) FILTER (side = 'prev')::DOUBLE AS netsales_prev,
    sum(profit) FILTER (side = 'cur')::DOUBLE AS profit_cur,
    sum(profit) FILTER (side = 'prev')::DOUBLE AS profit_prev,
    count(DISTINCT tanggal) FILTER (side = 'cur')::INTEGER AS selling_days
FROM windows JOIN dated_sales ON tanggal BETWEEN first_day AND last_day
GROUP BY ALL
