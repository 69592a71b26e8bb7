-- Each parent of a code, compared with every other parent of that code.
WITH seen AS (
    SELECT 'article_code' AS child_level, article_code AS child_code, subcat AS parent_code, tanggal
    FROM dated_sales
    UNION ALL SELECT 'subcat', subcat, cat, tanggal FROM dated_sales
    UNION ALL SELECT 'cat', cat, div, tanggal FROM dated_sales
    UNION ALL SELECT 'div', div, directorate_code, tanggal FROM dated_sales
), links AS (
    SELECT child_level, child_code, parent_code,
        count(*) AS row_count, min(tanggal) AS first_date, max(tanggal) AS last_date
    FROM seen
    GROUP BY ALL
)
SELECT own.*,
    bool_or(own.first_date <= other.last_date AND other.first_date <= own.last_date) AS overlapping
FROM links AS own JOIN links AS other
    ON own.child_level = other.child_level
    AND own.child_code = other.child_code
    AND own.parent_code <> other.parent_code
GROUP BY ALL
