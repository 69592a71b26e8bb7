-- March 1 to June 18 of both years by month, straight from the CSV lines.
WITH typed AS (
    SELECT file_name, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        CASE WHEN tanggal SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND tanggal >= '0001'
            THEN try_cast(tanggal AS DATE) END AS sale_date,
        CASE WHEN qty SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(qty) AS DECIMAL(18, 4)) END AS qty,
        CASE WHEN netsales SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(netsales) AS DECIMAL(18, 4)) END AS netsales,
        CASE WHEN profit SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(profit) AS DECIMAL(18, 4)) END AS profit
    FROM csv_rows
)
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(qty) FILTER (year(sale_date) = 2019)::DOUBLE AS qty19,
    sum(qty) FILTER (year(sale_date) = 2020)::DOUBLE AS qty20,
    sum(netsales) FILTER (year(sale_date) = 2019)::DOUBLE AS netsales19,
    sum(netsales) FILTER (year(sale_date) = 2020)::DOUBLE AS netsales20,
    sum(profit) FILTER (year(sale_date) = 2019)::DOUBLE AS profit19,
    sum(profit) FILTER (year(sale_date) = 2020)::DOUBLE AS profit20,
    strftime(sale_date, '2020-%m') AS month, monthname(sale_date) AS month_name
FROM typed
WHERE sale_date BETWEEN '2020-03-01' AND '2020-06-18' AND file_name GLOB 'sales_article_20*.csv'
    OR sale_date BETWEEN '2019-03-01' AND '2019-06-18' AND file_name GLOB 'sales_article_19*.csv'
GROUP BY ALL
