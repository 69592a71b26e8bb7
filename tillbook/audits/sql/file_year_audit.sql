-- The rows that are not in a sales file of their own year.
WITH tagged AS (
    SELECT *, if(source_file GLOB 'sales_article_[0-9][0-9]*.csv', source_file[15:16], NULL) AS file_year
    FROM dated_sales
)
SELECT source_file, year(tanggal)::INTEGER AS sale_year, file_year,
    if(file_year IS NULL, 'file_not_matched', 'other_year') AS reason,
    count(*) AS row_count, count(DISTINCT store_code) AS store_count,
    min(tanggal) AS first_date, max(tanggal) AS last_date, sum(netsales)::DOUBLE AS netsales
FROM tagged
WHERE file_year IS NULL OR file_year::INTEGER <> year(tanggal) % 100
GROUP BY ALL
