-- Growth, margins and rank per store for November 15, its month and its year.
WITH kinds(kind, starts) AS (
    VALUES ('day', '11-15'), ('mtd', '11-01'), ('ytd', '01-01')
), totals AS (
    SELECT kind, store_code,
        sum(netsales) FILTER (year(tanggal) = 2020) AS v20, sum(profit) FILTER (year(tanggal) = 2020) AS p20,
        sum(netsales) FILTER (year(tanggal) = 2019) AS v19, sum(profit) FILTER (year(tanggal) = 2019) AS p19
    FROM kinds JOIN dated_sales ON strftime(tanggal, '%m-%d') BETWEEN starts AND '11-15'
    WHERE year(tanggal) IN (2019, 2020)
    GROUP BY ALL
), scores AS (
    SELECT kind, store_code, v20::DOUBLE AS netsales20, v19::DOUBLE AS netsales19,
        if(v19 > 0, ((v20 - v19) * 10000)::HUGEINT / (v19 * 10000)::HUGEINT, NULL) AS growth,
        if(v20 > 0, p20::DOUBLE / v20::DOUBLE, NULL) AS margin20,
        if(v19 > 0, p19::DOUBLE / v19::DOUBLE, NULL) AS margin19
    FROM totals
)
SELECT *,
    if(growth IS NULL, NULL, rank() OVER (PARTITION BY kind ORDER BY growth DESC NULLS LAST))::INTEGER
        AS growth_rank
FROM scores
