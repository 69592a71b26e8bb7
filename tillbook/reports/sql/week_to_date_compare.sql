-- Every day's week so far, and the same days 52 weeks earlier.
WITH days AS (
    SELECT as_of, as_of - (isodow(as_of) - 1)::INTEGER AS week_start
    FROM (
        SELECT unnest(generate_series(DATE '2020-03-10', DATE '2021-03-31', INTERVAL 1 DAY))::DATE AS as_of
    )
), windows AS (
    SELECT *, 'cur' AS side, week_start AS first_day, as_of AS last_day FROM days
    UNION ALL
    SELECT *, 'prev', week_start - 364, as_of - 364 FROM days
)
SELECT as_of, week_start, store_code, directorate_code,
    sum(netsales) FILTER (side = 'cur')::DOUBLE AS netsales_cur,
    sum(netsales) FILTER (side = 'prev')::DOUBLE AS netsales_prev,
    sum(qty) FILTER (side = 'cur')::DOUBLE AS qty_cur,
    sum(qty) FILTER (side = 'prev')::DOUBLE AS qty_prev,
    sum(profit) FILTER (side = 'cur')::DOUBLE AS profit_cur,
    sum(profit) FILTER (side = 'prev')::DOUBLE AS profit_prev
FROM windows JOIN dated_sales ON tanggal BETWEEN first_day AND last_day
GROUP BY ALL
