-- Once the late rows are added, it no longer matters when a row landed.
WITH windows AS (
    SELECT kind, day::DATE AS as_of, date_trunc(unit, day)::DATE AS first_day
    FROM generate_series(DATE '2020-03-10', DATE '2020-04-08', INTERVAL 1 DAY) days(day),
        (VALUES ('ytd', 'year'), ('mtd', 'month')) kinds(kind, unit)
)
SELECT kind, as_of, store_code, store_desc, directorate_code, directorate_name,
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
FROM windows JOIN dated_sales
    ON tanggal BETWEEN first_day AND as_of
    OR tanggal BETWEEN first_day - INTERVAL 1 YEAR AND as_of - INTERVAL 1 YEAR
WHERE source_file GLOB strftime(tanggal, 'sales_article_%y*.csv')
GROUP BY ALL
