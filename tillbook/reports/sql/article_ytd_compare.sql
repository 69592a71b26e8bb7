-- Both years per store and article.
SELECT store_code, article_code,
    CASE
        WHEN year(min(tanggal)) = 2020 THEN 'new'
        WHEN year(max(tanggal)) = 2019 THEN 'lost'
        ELSE 'both'
    END AS status,
    max(tanggal) AS last_sold,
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
WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
GROUP BY store_code, article_code
