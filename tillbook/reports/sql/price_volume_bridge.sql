-- Volume, price and assortment effects, article by article.
WITH compared AS (
    SELECT * FROM dated_sales
    WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
), articles AS (
    SELECT store_code, directorate_code, article_code,
        coalesce(sum(qty) FILTER (year(tanggal) = 2020), 0) AS q20,
        coalesce(sum(qty) FILTER (year(tanggal) = 2019), 0) AS q19,
        coalesce(sum(netsales) FILTER (year(tanggal) = 2020), 0) AS v20,
        coalesce(sum(netsales) FILTER (year(tanggal) = 2019), 0) AS v19,
        q19 > 0 AND q20 > 0 AS continuing
    FROM compared
    WHERE qty IS NOT NULL AND netsales IS NOT NULL
    GROUP BY store_code, directorate_code, article_code
)
SELECT store_code, directorate_code,
    sum(v19)::DOUBLE AS netsales19,
    round(sum(if(continuing, (q20 - q19) * v19::DOUBLE / q19, 0)), 6) AS volume_effect,
    round(sum(if(continuing, v20 - q20 * v19::DOUBLE / q19, 0)), 6) AS price_effect,
    sum(if(continuing, 0, v20 - v19))::DOUBLE AS assortment_effect,
    sum(v20)::DOUBLE AS netsales20
FROM articles
GROUP BY ALL
