-- March to June 2020 up to their closing days, from the sales that survive the resends.
WITH surviving AS (
    SELECT * FROM dated_sales ANTI JOIN dated_resends USING (store_code, tanggal)
    UNION ALL BY NAME
    SELECT * FROM dated_resends
)
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(qty) FILTER (year(tanggal) = 2019)::DOUBLE AS qty19,
    sum(qty) FILTER (year(tanggal) = 2020)::DOUBLE AS qty20,
    sum(netsales) FILTER (year(tanggal) = 2019)::DOUBLE AS netsales19,
    sum(netsales) FILTER (year(tanggal) = 2020)::DOUBLE AS netsales20,
    sum(profit) FILTER (year(tanggal) = 2019)::DOUBLE AS profit19,
    sum(profit) FILTER (year(tanggal) = 2020)::DOUBLE AS profit20,
    strftime(tanggal, '2020-%m') AS month, monthname(tanggal) AS month_name
FROM surviving
WHERE tanggal BETWEEN '2020-03-01' AND '2020-06-18' OR tanggal BETWEEN '2019-03-01' AND '2019-06-18'
GROUP BY ALL
