-- One row per snapshot row and year that has any value.
SELECT file_name, kind, as_of, store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system, 2020 AS sale_year,
    netsales20 AS netsales, qty20 AS qty, sales20 AS sales,
    cogs20 AS cogs, ppn20 AS ppn, profit20 AS profit
FROM snapshots
WHERE coalesce(netsales20, qty20, sales20, cogs20, ppn20, profit20) IS NOT NULL
UNION ALL
SELECT file_name, kind, as_of, store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system, 2019 AS sale_year,
    netsales19 AS netsales, qty19 AS qty, sales19 AS sales,
    cogs19 AS cogs, ppn19 AS ppn, profit19 AS profit
FROM snapshots
WHERE coalesce(netsales19, qty19, sales19, cogs19, ppn19, profit19) IS NOT NULL
