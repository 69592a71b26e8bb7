-- Each whole month from January 2020 to March 2021 beside the same days a year earlier.
-- February 2020 ends on a day without a twin, and February 2021 does not reach the leap day.
WITH placed AS (
    SELECT *, 'cur' AS side, last_day(tanggal) AS as_of FROM dated_sales
    UNION ALL
    SELECT *, 'prev', last_day(tanggal + INTERVAL 1 YEAR) FROM dated_sales
    WHERE strftime(tanggal, '%Y-%m') <> '2019-02' AND tanggal <> '2020-02-29'
)
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(qty) FILTER (side = 'prev')::DOUBLE AS qty_prev,
    sum(qty) FILTER (side = 'cur')::DOUBLE AS qty_cur,
    sum(netsales) FILTER (side = 'prev')::DOUBLE AS netsales_prev,
    sum(netsales) FILTER (side = 'cur')::DOUBLE AS netsales_cur,
    sum(profit) FILTER (side = 'prev')::DOUBLE AS profit_prev,
    sum(profit) FILTER (side = 'cur')::DOUBLE AS profit_cur,
    strftime(as_of, '%Y-%m') AS month, monthname(as_of) AS month_name, as_of
FROM placed
WHERE as_of BETWEEN '2020-01-01' AND '2021-03-31'
GROUP BY ALL
