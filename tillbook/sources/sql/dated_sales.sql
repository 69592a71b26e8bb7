-- The article rows that have a real date, typed.
SELECT source_file, landed_at, sale_date AS tanggal,
    store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system, article_code, article_desc,
    netsales_amount AS netsales, qty_amount AS qty, sales_amount AS sales,
    cogs_amount AS cogs, ppn_amount AS ppn, profit_amount AS profit
FROM parsed_sales
WHERE sale_date IS NOT NULL
