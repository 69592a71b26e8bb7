-- The groups of only one year, and what the other year has in their place.
WITH compared AS (
    SELECT * FROM dated_sales
    WHERE tanggal BETWEEN '2020-01-01' AND '2020-11-15' OR tanggal BETWEEN '2019-01-01' AND '2019-11-15'
), lonely AS (
    SELECT store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        min(year(tanggal))::INTEGER AS sale_year, count(*) AS row_count, sum(netsales)::DOUBLE AS netsales
    FROM compared
    GROUP BY ALL
    HAVING count(DISTINCT year(tanggal)) = 1
)
SELECT *,
    CASE
        WHEN EXISTS (
            SELECT 1 FROM compared AS other
            WHERE year(other.tanggal) <> lonely.sale_year
                AND other.store_code IS NOT DISTINCT FROM lonely.store_code
                AND other.directorate_code IS NOT DISTINCT FROM lonely.directorate_code
                AND other.div IS NOT DISTINCT FROM lonely.div
                AND other.cat IS NOT DISTINCT FROM lonely.cat
                AND other.subcat IS NOT DISTINCT FROM lonely.subcat
                AND other.system IS NOT DISTINCT FROM lonely.system
        ) THEN 'relabelled'
        WHEN NOT EXISTS (
            SELECT 1 FROM compared AS other
            WHERE year(other.tanggal) <> lonely.sale_year
                AND other.store_code IS NOT DISTINCT FROM lonely.store_code
        ) THEN 'store'
        ELSE 'assortment'
    END AS cause
FROM lonely
