-- The month up to March 10, 2020.
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(netsales)::DOUBLE AS netsales20,
    sum(qty)::DOUBLE AS qty20,
    sum(sales)::DOUBLE AS sales20,
    sum(cogs)::DOUBLE AS cogs20,
    sum(ppn)::DOUBLE AS ppn20,
    sum(profit)::DOUBLE AS profit20
FROM dated_sales
WHERE tanggal BETWEEN '2020-03-01' AND '2020-03-10'
GROUP BY ALL
