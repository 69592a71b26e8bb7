-- The archived totals of June 17 plus the sales since, for each day through July 2.
WITH days AS (
    SELECT unnest(generate_series(DATE '2020-06-18', DATE '2020-07-02', INTERVAL 1 DAY))::DATE AS as_of
), wanted AS (
    SELECT kind, as_of, date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE AS first_day
    FROM (SELECT unnest(['ytd', 'mtd']) AS kind, as_of FROM days)
), windows AS (
    SELECT kind, as_of, 'cur' AS side, first_day, as_of AS last_day FROM wanted
    UNION ALL
    SELECT kind, as_of, 'prev', (first_day - INTERVAL 1 YEAR)::DATE, (as_of - INTERVAL 1 YEAR)::DATE
    FROM wanted WHERE strftime(as_of, '%m-%d') <> '02-29'
), parts AS (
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
    FROM windows JOIN dated_sales ON tanggal BETWEEN first_day AND last_day
    WHERE strftime(tanggal, '%m-%d') >= '06-18'
    GROUP BY ALL
    UNION ALL
    SELECT wanted.kind, wanted.as_of, snapshots.* EXCLUDE (file_name, kind, as_of)
    FROM wanted JOIN snapshots ON wanted.kind = snapshots.kind AND first_day <= snapshots.as_of
    WHERE snapshots.as_of = '2020-06-17'
)
SELECT kind, as_of, store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(netsales20) AS netsales20, sum(netsales19) AS netsales19,
    sum(qty20) AS qty20, sum(qty19) AS qty19,
    sum(sales20) AS sales20, sum(sales19) AS sales19,
    sum(cogs20) AS cogs20, sum(cogs19) AS cogs19,
    sum(ppn20) AS ppn20, sum(ppn19) AS ppn19,
    sum(profit20) AS profit20, sum(profit19) AS profit19
FROM parts
GROUP BY ALL
