-- The month up to March 10, in 2020 and in 2019.
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(netsales) FILTER (year(tanggal) = 2020)::DOUBLE AS netsales20,
    sum(netsales) FILTER (year(tanggal) = 2019)::DOUBLE AS netsales19,
    sum(qty) FILTER (year(tanggal) = 2020)::DOUBLE AS qty20,
    sum(qty) FILTER (year(tanggal) = 2019)::DOUBLE AS qty19,
    sum(sales) FILTER (year(tanggal) = 2020)::DOUBLE AS sales20,
    sum(sales) FILTER (year(tanggal) = 2019)::DOUBLE AS sales19,
    sum(cogs) FILTER (year(tanggal) = 2020)::DOUBLE AS cogs20,
    sum(cogs) FILTER (year(tanggal) = 2019)::DOUBLE AS cogs19,
    sum(ppn) FILTER (year(tanggal) = 2020)::DOUBLE AS ppn20,
    sum(ppn) FILTER (year(tanggal) = 2019)::DOUBLE AS ppn19,
    sum(profit) FILTER (year(tanggal) = 2020)::DOUBLE AS profit20,
    sum(profit) FILTER (year(tanggal) = 2019)::DOUBLE AS profit19
FROM dated_sales
WHERE tanggal BETWEEN '2020-03-01' AND '2020-03-10' OR tanggal BETWEEN '2019-03-01' AND '2019-03-10'
GROUP BY ALL
