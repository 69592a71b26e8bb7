-- March 10 to 31: archived comparisons where they exist, fresh ones elsewhere.
WITH days AS (
    SELECT unnest(generate_series(DATE '2020-03-10', DATE '2020-03-31', INTERVAL 1 DAY))::DATE AS as_of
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
    GROUP BY ALL
)
SELECT *, 'computed' AS origin FROM fresh ANTI JOIN snapshots USING (kind, as_of)
UNION ALL
SELECT * EXCLUDE (file_name), 'kept' FROM snapshots WHERE as_of BETWEEN '2020-03-10' AND '2020-03-31'
