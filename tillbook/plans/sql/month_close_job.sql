-- Strict totals of the latest month-to-date snapshot of January to June 2020.
WITH closing AS (
    SELECT * FROM snapshots
    WHERE kind = 'mtd'
    QUALIFY as_of = max(as_of) OVER (PARTITION BY date_trunc('month', as_of))
)
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    CASE WHEN count(qty19) = count(*) THEN sum(qty19) END AS qty19,
    CASE WHEN count(qty20) = count(*) THEN sum(qty20) END AS qty20,
    CASE WHEN count(netsales19) = count(*) THEN sum(netsales19) END AS netsales19,
    CASE WHEN count(netsales20) = count(*) THEN sum(netsales20) END AS netsales20,
    CASE WHEN count(profit19) = count(*) THEN sum(profit19) END AS profit19,
    CASE WHEN count(profit20) = count(*) THEN sum(profit20) END AS profit20,
    strftime(as_of, '%Y-%m') AS month, monthname(as_of) AS month_name
FROM closing
WHERE as_of BETWEEN '2020-01-01' AND '2020-06-30'
GROUP BY ALL
