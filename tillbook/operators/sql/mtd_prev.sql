-- The month up to March 10, 2019.
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(netsales)::DOUBLE AS netsales19,
    sum(qty)::DOUBLE AS qty19,
    sum(sales)::DOUBLE AS sales19,
    sum(cogs)::DOUBLE AS cogs19,
    sum(ppn)::DOUBLE AS ppn19,
    sum(profit)::DOUBLE AS profit19
FROM dated_sales
WHERE tanggal BETWEEN '2019-03-01' AND '2019-03-10'
GROUP BY ALL
