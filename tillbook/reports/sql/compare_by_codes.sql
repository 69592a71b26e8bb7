-- Totals by codes, each code under the description that it had last.
WITH compared AS (
    SELECT * FROM dated_sales
    WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
), totals AS (
    SELECT store_code, directorate_code, div, cat, subcat, system,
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
    FROM compared
    GROUP BY ALL
)
SELECT
    store_code,
    (SELECT first(store_desc ORDER BY tanggal DESC, store_desc) FROM compared
        WHERE compared.store_code = totals.store_code AND store_desc IS NOT NULL
    ) AS store_desc,
    directorate_code,
    (SELECT first(directorate_name ORDER BY tanggal DESC, directorate_name) FROM compared
        WHERE compared.directorate_code = totals.directorate_code AND directorate_name IS NOT NULL
    ) AS directorate_name,
    div,
    (SELECT first(divdesc ORDER BY tanggal DESC, divdesc) FROM compared
        WHERE compared.div = totals.div AND divdesc IS NOT NULL
    ) AS divdesc,
    cat,
    (SELECT first(catdesc ORDER BY tanggal DESC, catdesc) FROM compared
        WHERE compared.cat = totals.cat AND catdesc IS NOT NULL
    ) AS catdesc,
    subcat,
    (SELECT first(subcatdesc ORDER BY tanggal DESC, subcatdesc) FROM compared
        WHERE compared.subcat = totals.subcat AND subcatdesc IS NOT NULL
    ) AS subcatdesc,
    system, netsales20, netsales19, qty20, qty19, sales20, sales19,
    cogs20, cogs19, ppn20, ppn19, profit20, profit19
FROM totals
