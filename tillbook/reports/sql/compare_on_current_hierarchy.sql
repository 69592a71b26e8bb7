-- Every row under the latest complete merchandise path of its article.
WITH pathed AS (
    SELECT *, [directorate_code, div, cat, subcat] AS own_path FROM dated_sales WHERE tanggal <= '2020-11-15'
), latest AS (
    SELECT article_code, first(own_path ORDER BY tanggal DESC, own_path) AS latest_path
    FROM pathed
    WHERE list_count(own_path) = 4
    GROUP BY ALL
), restated AS (
    SELECT store_code, tanggal, netsales, qty, profit, own_path, coalesce(latest_path, own_path) AS new_path
    FROM pathed LEFT JOIN latest USING (article_code)
    WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
)
SELECT store_code,
    new_path[1] AS directorate_code, new_path[2] AS div, new_path[3] AS cat, new_path[4] AS subcat,
    sum(netsales) FILTER (year(tanggal) = 2020)::DOUBLE AS netsales20,
    sum(netsales) FILTER (year(tanggal) = 2019)::DOUBLE AS netsales19,
    sum(qty) FILTER (year(tanggal) = 2020)::DOUBLE AS qty20,
    sum(qty) FILTER (year(tanggal) = 2019)::DOUBLE AS qty19,
    sum(profit) FILTER (year(tanggal) = 2020)::DOUBLE AS profit20,
    sum(profit) FILTER (year(tanggal) = 2019)::DOUBLE AS profit19,
    count(*) FILTER (new_path IS DISTINCT FROM own_path) AS moved_rows
FROM restated
GROUP BY ALL
