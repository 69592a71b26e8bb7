-- The closed months of January to June, each numbered in key order.
WITH closing AS (
    SELECT * FROM snapshots
    WHERE kind = 'mtd' AND as_of BETWEEN '2020-01-01' AND '2020-06-30'
    QUALIFY as_of = max(as_of) OVER (PARTITION BY date_trunc('month', as_of))
), closed AS (
    SELECT strftime(as_of, '%Y-%m') AS month,
        store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        if(count(qty19) = count(*), sum(qty19), NULL) AS qty19,
        if(count(qty20) = count(*), sum(qty20), NULL) AS qty20,
        if(count(netsales19) = count(*), sum(netsales19), NULL) AS netsales19,
        if(count(netsales20) = count(*), sum(netsales20), NULL) AS netsales20,
        if(count(profit19) = count(*), sum(profit19), NULL) AS profit19,
        if(count(profit20) = count(*), sum(profit20), NULL) AS profit20,
        monthname(as_of) AS month_name
    FROM closing
    GROUP BY ALL
)
SELECT month, row_number() OVER in_key_order AS row_position, * EXCLUDE (month)
FROM closed
WINDOW in_key_order AS (
    PARTITION BY month
    ORDER BY store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system
)
