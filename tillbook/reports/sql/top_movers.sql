-- The five largest gains and losses of each store.
WITH compared AS (
    SELECT * FROM dated_sales
    WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
), cells AS (
    SELECT store_code, subcat,
        coalesce(sum(netsales) FILTER (year(tanggal) = 2020), 0) AS v20,
        coalesce(sum(netsales) FILTER (year(tanggal) = 2019), 0) AS v19
    FROM compared
    GROUP BY ALL
)
SELECT store_code, if(v20 > v19, 'gain', 'loss') AS direction,
    (row_number() OVER largest_first)::INTEGER AS place,
    subcat, v20::DOUBLE AS netsales20, v19::DOUBLE AS netsales19, (v20 - v19)::DOUBLE AS netsales_change
FROM cells
WHERE v20 <> v19
WINDOW largest_first AS (PARTITION BY store_code, v20 > v19 ORDER BY abs(v20 - v19) DESC, subcat NULLS LAST)
QUALIFY place <= 5
