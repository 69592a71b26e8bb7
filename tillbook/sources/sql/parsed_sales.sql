-- Every article row as delivered, with its typed date and amounts beside the text.
SELECT *,
    CASE WHEN tanggal SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND tanggal >= '0001'
        THEN try_cast(tanggal AS DATE) END AS sale_date,
    CASE WHEN netsales SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        THEN try_cast(trim(netsales) AS DECIMAL(18, 4)) END AS netsales_amount,
    CASE WHEN qty SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        THEN try_cast(trim(qty) AS DECIMAL(18, 4)) END AS qty_amount,
    CASE WHEN sales SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        THEN try_cast(trim(sales) AS DECIMAL(18, 4)) END AS sales_amount,
    CASE WHEN cogs SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        THEN try_cast(trim(cogs) AS DECIMAL(18, 4)) END AS cogs_amount,
    CASE WHEN ppn SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        THEN try_cast(trim(ppn) AS DECIMAL(18, 4)) END AS ppn_amount,
    CASE WHEN profit SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
        THEN try_cast(trim(profit) AS DECIMAL(18, 4)) END AS profit_amount
FROM article_sales
