-- Totals per family, with the families found as the transitive closure of shared articles.
WITH RECURSIVE listings AS (
    SELECT DISTINCT article_code, subcat FROM dated_sales WHERE subcat IS NOT NULL
), links AS (
    SELECT DISTINCT a.subcat AS here, b.subcat AS there
    FROM listings AS a JOIN listings AS b USING (article_code)
), reach(subcat, relative) AS (
    SELECT subcat, subcat FROM listings
    UNION
    SELECT subcat, there FROM reach JOIN links ON relative = here
), families AS (
    SELECT subcat, min(relative) AS family, count(DISTINCT relative) AS members FROM reach GROUP BY ALL
)
SELECT store_code, family, coalesce(members, 0)::INTEGER AS family_size,
    sum(netsales) FILTER (year(tanggal) = 2020)::DOUBLE AS netsales20,
    sum(netsales) FILTER (year(tanggal) = 2019)::DOUBLE AS netsales19,
    sum(qty) FILTER (year(tanggal) = 2020)::DOUBLE AS qty20,
    sum(qty) FILTER (year(tanggal) = 2019)::DOUBLE AS qty19,
    sum(profit) FILTER (year(tanggal) = 2020)::DOUBLE AS profit20,
    sum(profit) FILTER (year(tanggal) = 2019)::DOUBLE AS profit19
FROM dated_sales LEFT JOIN families USING (subcat)
WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
GROUP BY ALL
