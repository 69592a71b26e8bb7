-- The archive rows whose file is named like a finished snapshot.
SELECT file_name, file_name[7:9] AS kind, try_cast(file_name[11:20] AS DATE) AS as_of,
    store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    netsales20, netsales19, qty20, qty19, sales20, sales19,
    cogs20, cogs19, ppn20, ppn19, profit20, profit19
FROM snapshot_archive
WHERE file_name SIMILAR TO 'sales-(ytd|mtd)-[0-9]{4}-[0-9]{2}-[0-9]{2}\.RDS' AND as_of >= DATE '0001-01-01'
