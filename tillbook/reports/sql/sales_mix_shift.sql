-- Each division's share of its store and of the chain.
WITH compared AS (
    SELECT * FROM dated_sales
    WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
), cells AS (
    SELECT store_code, div,
        coalesce(sum(netsales) FILTER (year(tanggal) = 2020), 0) AS v20,
        coalesce(sum(netsales) FILTER (year(tanggal) = 2019), 0) AS v19
    FROM compared
    GROUP BY ALL
)
SELECT store_code, div, v20::DOUBLE AS netsales20, v19::DOUBLE AS netsales19,
    if(sum(v20) OVER store > 0, v20::DOUBLE / sum(v20) OVER store, NULL) AS share20,
    if(sum(v19) OVER store > 0, v19::DOUBLE / sum(v19) OVER store, NULL) AS share19,
    if(sum(v20) OVER () > 0, (sum(v20) OVER division)::DOUBLE / sum(v20) OVER (), NULL) AS chain_share20,
    if(sum(v19) OVER () > 0, (sum(v19) OVER division)::DOUBLE / sum(v19) OVER (), NULL) AS chain_share19
FROM cells
WINDOW store AS (PARTITION BY store_code), division AS (PARTITION BY div)
