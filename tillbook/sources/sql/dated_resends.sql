-- The typed rows of the latest delivery of each resent store day.
SELECT * FROM (
    SELECT source_file, landed_at, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        CASE WHEN tanggal SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND tanggal >= '0001'
            THEN try_cast(tanggal AS DATE) END AS tanggal,
        CASE WHEN netsales SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(netsales) AS DECIMAL(18, 4)) END AS netsales,
        CASE WHEN qty SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(qty) AS DECIMAL(18, 4)) END AS qty,
        CASE WHEN sales SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(sales) AS DECIMAL(18, 4)) END AS sales,
        CASE WHEN cogs SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(cogs) AS DECIMAL(18, 4)) END AS cogs,
        CASE WHEN ppn SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(ppn) AS DECIMAL(18, 4)) END AS ppn,
        CASE WHEN profit SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            THEN try_cast(trim(profit) AS DECIMAL(18, 4)) END AS profit
    FROM resent_sales
)
WHERE tanggal IS NOT NULL AND store_code IS NOT NULL
QUALIFY rank() OVER (PARTITION BY store_code, tanggal ORDER BY landed_at DESC, source_file DESC) = 1
