-- The data lines of the sales files as text columns.
SELECT file_name, file_name[15:16] AS file_year, tanggal,
    store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    article_code, article_desc, netsales, qty, sales, cogs, ppn, profit
FROM csv_rows
