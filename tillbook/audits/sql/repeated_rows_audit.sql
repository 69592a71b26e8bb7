-- Each store month with and without its copied rows.
WITH distinct_sales AS (
    SELECT store_code, sale_date, netsales_amount,
        count(*) AS copies, count(DISTINCT source_file) AS files, sum(netsales_amount) AS delivered
    FROM parsed_sales
    WHERE sale_date IS NOT NULL
    GROUP BY sale_date, netsales_amount, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        article_code, article_desc, netsales, qty, sales, cogs, ppn, profit
)
SELECT store_code, strftime(sale_date, '%Y-%m') AS month,
    sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
    count(*) FILTER (files > 1) AS cross_file_rows,
    sum(delivered)::DOUBLE AS netsales, sum(netsales_amount)::DOUBLE AS distinct_netsales
FROM distinct_sales
GROUP BY ALL
