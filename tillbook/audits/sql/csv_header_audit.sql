-- Per file, how its header and its lines deviate.
WITH lines AS (
    SELECT *, [
        'tanggal', 'store_code', 'store_desc', 'directorate_code', 'directorate_name', 'div', 'divdesc',
        'cat', 'catdesc', 'subcat', 'subcatdesc', 'system',
        'netsales', 'qty', 'sales', 'cogs', 'ppn', 'profit'
    ] AS required
    FROM csv_fields
)
SELECT file_name,
    file_name GLOB 'sales_article_[0-9][0-9]*.csv' AS selected,
    coalesce(array_to_string(
        list_sort([name FOR name IN required IF list_position(header_names, name) IS NULL]), ','
    ), '') AS missing_columns,
    coalesce(array_to_string(
        list_sort([name FOR name IN list_distinct(header_names) IF NOT list_contains(required, name)]), ','
    ), '') AS other_columns,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(fields) < len(header_names)) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > len(header_names)) AS long_lines,
    count(*) FILTER (is_data AND line_text = header) AS repeated_headers
FROM lines
GROUP BY file_name, header_names, required
