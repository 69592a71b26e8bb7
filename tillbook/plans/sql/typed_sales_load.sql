-- The rows with a real date, typed, with the number of values that typing lost.
SELECT source_file, sale_date AS tanggal, year(sale_date)::INTEGER AS sale_year,
    store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system, article_code, article_desc,
    netsales_amount AS netsales, qty_amount AS qty, sales_amount AS sales,
    cogs_amount AS cogs, ppn_amount AS ppn, profit_amount AS profit,
    (netsales IS NOT NULL AND netsales_amount IS NULL)::INTEGER
        + (qty IS NOT NULL AND qty_amount IS NULL)::INTEGER
        + (sales IS NOT NULL AND sales_amount IS NULL)::INTEGER
        + (cogs IS NOT NULL AND cogs_amount IS NULL)::INTEGER
        + (ppn IS NOT NULL AND ppn_amount IS NULL)::INTEGER
        + (profit IS NOT NULL AND profit_amount IS NULL)::INTEGER AS bad_measures
FROM parsed_sales
WHERE sale_date IS NOT NULL
