-- Per file and typed column, the missing and the invalid values.
WITH cells AS (
    SELECT source_file, 'tanggal' AS column_name, tanggal AS given, sale_date IS NULL AS lost
    FROM parsed_sales
    UNION ALL SELECT source_file, 'netsales', netsales, netsales_amount IS NULL FROM parsed_sales
    UNION ALL SELECT source_file, 'qty', qty, qty_amount IS NULL FROM parsed_sales
    UNION ALL SELECT source_file, 'sales', sales, sales_amount IS NULL FROM parsed_sales
    UNION ALL SELECT source_file, 'cogs', cogs, cogs_amount IS NULL FROM parsed_sales
    UNION ALL SELECT source_file, 'ppn', ppn, ppn_amount IS NULL FROM parsed_sales
    UNION ALL SELECT source_file, 'profit', profit, profit_amount IS NULL FROM parsed_sales
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, column_name, given) AS occurrences FROM cells
)
SELECT source_file, column_name,
    count(*) AS row_count,
    count(*) - count(given) AS null_count,
    count(given) FILTER (lost) AS invalid_count,
    first(given ORDER BY occurrences DESC, given) FILTER (lost AND given IS NOT NULL) AS commonest_invalid
FROM counted
GROUP BY ALL
