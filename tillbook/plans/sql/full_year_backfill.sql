-- Control totals of both kinds of comparison for every day of 2020.
WITH days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY))::DATE AS as_of
), wanted AS (
    SELECT kind, as_of, date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE AS first_day
    FROM (SELECT unnest(['ytd', 'mtd']) AS kind, as_of FROM days)
), windows AS (
    SELECT kind, as_of, 'cur' AS side, first_day, as_of AS last_day FROM wanted
    UNION ALL
    SELECT kind, as_of, 'prev', (first_day - INTERVAL 1 YEAR)::DATE, (as_of - INTERVAL 1 YEAR)::DATE
    FROM wanted WHERE strftime(as_of, '%m-%d') <> '02-29'
), fresh AS (
    SELECT kind, as_of, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        sum(netsales) FILTER (year(tanggal) = 2020) AS netsales20,
        sum(netsales) FILTER (year(tanggal) = 2019) AS netsales19,
        sum(qty) FILTER (year(tanggal) = 2020) AS qty20,
        sum(qty) FILTER (year(tanggal) = 2019) AS qty19,
        sum(sales) FILTER (year(tanggal) = 2020) AS sales20,
        sum(sales) FILTER (year(tanggal) = 2019) AS sales19,
        sum(cogs) FILTER (year(tanggal) = 2020) AS cogs20,
        sum(cogs) FILTER (year(tanggal) = 2019) AS cogs19,
        sum(ppn) FILTER (year(tanggal) = 2020) AS ppn20,
        sum(ppn) FILTER (year(tanggal) = 2019) AS ppn19,
        sum(profit) FILTER (year(tanggal) = 2020) AS profit20,
        sum(profit) FILTER (year(tanggal) = 2019) AS profit19
    FROM windows JOIN dated_sales ON tanggal BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT kind, as_of, count(*) AS group_count,
    count(*) FILTER ((netsales20 IS NULL) <> (netsales19 IS NULL)) AS half_empty_count,
    sum(netsales20)::DOUBLE AS netsales20, sum(netsales19)::DOUBLE AS netsales19,
    sum(qty20)::DOUBLE AS qty20, sum(qty19)::DOUBLE AS qty19,
    sum(sales20)::DOUBLE AS sales20, sum(sales19)::DOUBLE AS sales19,
    sum(cogs20)::DOUBLE AS cogs20, sum(cogs19)::DOUBLE AS cogs19,
    sum(ppn20)::DOUBLE AS ppn20, sum(ppn19)::DOUBLE AS ppn19,
    sum(profit20)::DOUBLE AS profit20, sum(profit19)::DOUBLE AS profit19
FROM fresh
GROUP BY ALL
