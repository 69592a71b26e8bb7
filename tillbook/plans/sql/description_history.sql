-- The runs of dates on which a code's commonest description stays the same.
WITH seen AS (
    SELECT 'store_code' AS code_level, store_code AS code, store_desc AS description, tanggal
    FROM dated_sales
    UNION ALL SELECT 'directorate_code', directorate_code, directorate_name, tanggal FROM dated_sales
    UNION ALL SELECT 'div', div, divdesc, tanggal FROM dated_sales
    UNION ALL SELECT 'cat', cat, catdesc, tanggal FROM dated_sales
    UNION ALL SELECT 'subcat', subcat, subcatdesc, tanggal FROM dated_sales
), daily AS (
    SELECT code_level, code, tanggal, description
    FROM seen
    WHERE code IS NOT NULL AND description IS NOT NULL
    GROUP BY code_level, code, tanggal, description
    QUALIFY row_number() OVER (
        PARTITION BY code_level, code, tanggal ORDER BY count(*) DESC, description
    ) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY code_level, code ORDER BY tanggal)
)
SELECT code_level, code, (row_number() OVER runs)::INTEGER AS version_no, description,
    tanggal AS valid_from, lead(tanggal) OVER runs - 1 AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY code_level, code ORDER BY tanggal)
