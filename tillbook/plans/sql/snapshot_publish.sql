-- The totals of the archived snapshots, with June 14 to 18 made anew, and of each month closed from them.
WITH windows AS (
    SELECT kind, day::DATE AS as_of, date_trunc(unit, day)::DATE AS first_day
    FROM generate_series(DATE '2020-06-14', DATE '2020-06-18', INTERVAL 1 DAY) days(day),
        (VALUES ('ytd', 'year'), ('mtd', 'month')) kinds(kind, unit)
), stored AS (
    SELECT kind, as_of, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        sum(COLUMNS('^(qty|netsales|profit)$')) FILTER (year(tanggal) = 2019)::DOUBLE AS "\119",
        sum(COLUMNS('^(qty|netsales|profit)$')) FILTER (year(tanggal) = 2020)::DOUBLE AS "\120"
    FROM windows JOIN dated_sales
        ON tanggal BETWEEN first_day AND as_of
        OR tanggal BETWEEN first_day - INTERVAL 1 YEAR AND as_of - INTERVAL 1 YEAR
    WHERE source_file GLOB strftime(tanggal, 'sales_article_%y*.csv')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * FROM snapshots WHERE as_of NOT BETWEEN '2020-06-14' AND '2020-06-18'
), closed AS (
    SELECT 'month' AS kind, strftime(as_of, '%Y-%m') AS period, 'months/month=' || period AS location,
        CASE WHEN count(COLUMNS('^(qty|netsales|profit)(19|20)$')) = count(*)
            THEN sum(COLUMNS('^(qty|netsales|profit)(19|20)$')) END AS "\0"
    FROM (FROM stored WHERE kind = 'mtd' QUALIFY as_of = max(as_of) OVER (PARTITION BY date_trunc('month', as_of)))
    GROUP BY as_of, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system
)
SELECT kind, period, location, count(*) AS row_count,
    sum(qty19) AS qty19, sum(qty20) AS qty20, sum(netsales19) AS netsales19, sum(netsales20) AS netsales20,
    sum(profit19) AS profit19, sum(profit20) AS profit20
FROM (
    SELECT *, as_of::VARCHAR AS period, 'snapshots/kind=' || kind || '/as_of=' || as_of AS location FROM stored
    UNION ALL BY NAME
    SELECT * FROM closed
)
GROUP BY ALL
