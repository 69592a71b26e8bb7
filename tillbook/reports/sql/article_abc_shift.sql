-- Each article's place and class in both years.
WITH compared AS (
    SELECT * FROM dated_sales
    WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
), articles AS (
    SELECT article_code,
        sum(netsales) FILTER (year(tanggal) = 2020) AS v20,
        sum(netsales) FILTER (year(tanggal) = 2019) AS v19
    FROM compared
    WHERE article_code IS NOT NULL
    GROUP BY ALL
), classes20 AS (
    SELECT article_code, row_number() OVER best_first AS place20,
        CASE
            WHEN 100 * (sum(v20) OVER best_first - v20) < 80 * sum(v20) OVER () THEN 'A'
            WHEN 100 * (sum(v20) OVER best_first - v20) < 95 * sum(v20) OVER () THEN 'B'
            ELSE 'C'
        END AS class20
    FROM articles
    WHERE v20 > 0
    WINDOW best_first AS (ORDER BY v20 DESC, article_code)
), classes19 AS (
    SELECT article_code, row_number() OVER best_first AS place19,
        CASE
            WHEN 100 * (sum(v19) OVER best_first - v19) < 80 * sum(v19) OVER () THEN 'A'
            WHEN 100 * (sum(v19) OVER best_first - v19) < 95 * sum(v19) OVER () THEN 'B'
            ELSE 'C'
        END AS class19
    FROM articles
    WHERE v19 > 0
    WINDOW best_first AS (ORDER BY v19 DESC, article_code)
)
SELECT article_code, v20::DOUBLE AS netsales20, v19::DOUBLE AS netsales19, place20, place19, class20, class19
FROM articles LEFT JOIN classes20 USING (article_code) LEFT JOIN classes19 USING (article_code)
