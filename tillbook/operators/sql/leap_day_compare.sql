-- Five dates around the end of February under both rules for the leap day.
WITH days AS (
    SELECT unnest(['2020-02-28', '2020-02-29', '2020-03-01', '2021-02-28', '2021-03-01'])::DATE AS as_of
), wanted AS (
    SELECT unnest(['empty', 'clamp']) AS leap_rule, kind, as_of,
        date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE AS first_day
    FROM (SELECT unnest(['ytd', 'mtd']) AS kind, as_of FROM days)
), windows AS (
    SELECT leap_rule, kind, as_of, 'cur' AS side, first_day, as_of AS last_day FROM wanted
    UNION ALL
    SELECT leap_rule, kind, as_of, 'prev',
        (first_day - INTERVAL 1 YEAR)::DATE, (as_of - INTERVAL 1 YEAR)::DATE
    FROM wanted WHERE leap_rule = 'clamp' OR as_of <> '2020-02-29'
)
SELECT leap_rule, kind, as_of, store_code, store_desc, directorate_code, directorate_name,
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
GROUP BY ALL
