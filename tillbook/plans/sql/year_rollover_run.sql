-- December 30, 2020 to January 3, 2021, each window from the files of its own year.
WITH days AS (
    SELECT unnest(generate_series(DATE '2020-12-30', DATE '2021-01-03', INTERVAL 1 DAY))::DATE AS as_of
), wanted AS (
    SELECT kind, as_of, date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE AS first_day
    FROM (SELECT unnest(['ytd', 'mtd']) AS kind, as_of FROM days)
), windows AS (
    SELECT kind, as_of, 'cur' AS side, first_day, as_of AS last_day FROM wanted
    UNION ALL
    SELECT kind, as_of, 'prev', (first_day - INTERVAL 1 YEAR)::DATE, (as_of - INTERVAL 1 YEAR)::DATE
    FROM wanted WHERE strftime(as_of, '%m-%d') <> '02-29'
)
SELECT kind, as_of, strftime(as_of, '%y') AS cur_yy, strftime(as_of - INTERVAL 1 YEAR, '%y') AS prev_yy,
    store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    sum(netsales) FILTER (side = 'cur')::DOUBLE AS netsales_cur,
    sum(netsales) FILTER (side = 'prev')::DOUBLE AS netsales_prev,
    sum(qty) FILTER (side = 'cur')::DOUBLE AS qty_cur,
    sum(qty) FILTER (side = 'prev')::DOUBLE AS qty_prev,
    sum(sales) FILTER (side = 'cur')::DOUBLE AS sales_cur,
    sum(sales) FILTER (side = 'prev')::DOUBLE AS sales_prev,
    sum(cogs) FILTER (side = 'cur')::DOUBLE AS cogs_cur,
    sum(cogs) FILTER (side = 'prev')::DOUBLE AS cogs_prev,
    sum(ppn) FILTER (side = 'cur')::DOUBLE AS ppn_cur,
    sum(ppn) FILTER (side = 'prev')::DOUBLE AS ppn_prev,
    sum(profit) FILTER (side = 'cur')::DOUBLE AS profit_cur,
    sum(profit) FILTER (side = 'prev')::DOUBLE AS profit_prev
FROM windows JOIN dated_sales ON tanggal BETWEEN first_day AND last_day
WHERE source_file GLOB 'sales_article_' || strftime(first_day, '%y') || '*.csv'
GROUP BY ALL
