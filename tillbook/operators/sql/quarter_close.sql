-- Strict quarter totals of the rows that the months close on.
WITH closing AS (
    SELECT * FROM snapshots
    WHERE kind = 'mtd'
    QUALIFY as_of = max(as_of) OVER (PARTITION BY date_trunc('month', as_of))
)
SELECT year(as_of) || '-Q' || quarter(as_of) AS quarter,
    store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    count(DISTINCT as_of)::INTEGER AS month_count,
    CASE WHEN count(qty19) = count(*) THEN sum(qty19) END AS qty19,
    CASE WHEN count(qty20) = count(*) THEN sum(qty20) END AS qty20,
    CASE WHEN count(netsales19) = count(*) THEN sum(netsales19) END AS netsales19,
    CASE WHEN count(netsales20) = count(*) THEN sum(netsales20) END AS netsales20,
    CASE WHEN count(profit19) = count(*) THEN sum(profit19) END AS profit19,
    CASE WHEN count(profit20) = count(*) THEN sum(profit20) END AS profit20,
    sum(netsales19) AS known_netsales19,
    sum(netsales20) AS known_netsales20
FROM closing
GROUP BY ALL
