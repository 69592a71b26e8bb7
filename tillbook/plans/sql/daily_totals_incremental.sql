-- Daily totals per group, from all rows at once.
SELECT tanggal, store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    count(*) AS row_count,
    sum(netsales)::DOUBLE AS netsales,
    sum(qty)::DOUBLE AS qty,
    sum(sales)::DOUBLE AS sales,
    sum(cogs)::DOUBLE AS cogs,
    sum(ppn)::DOUBLE AS ppn,
    sum(profit)::DOUBLE AS profit,
    max(landed_at) AS last_landed_at
FROM dated_sales
GROUP BY ALL
