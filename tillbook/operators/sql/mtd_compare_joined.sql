-- The month up to March 10 of both years, totalled apart and then set side by side.
WITH totals AS (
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
    UNION ALL BY NAME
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
)
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    max(netsales20) AS netsales20, max(netsales19) AS netsales19,
    max(qty20) AS qty20, max(qty19) AS qty19,
    max(sales20) AS sales20, max(sales19) AS sales19,
    max(cogs20) AS cogs20, max(cogs19) AS cogs19,
    max(ppn20) AS ppn20, max(ppn19) AS ppn19,
    max(profit20) AS profit20, max(profit19) AS profit19
FROM totals
GROUP BY ALL
