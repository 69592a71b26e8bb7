-- The data lines that fail a check, with the first one that they fail.
SELECT file_name, line_no,
    CASE
        WHEN line_text = header THEN 'repeated_header'
        WHEN len(fields) <> len(header_names) THEN 'field_count'
        WHEN (length(tanggal) = 10 AND try_cast(tanggal AS DATE)::VARCHAR = tanggal) IS NOT TRUE
            THEN 'bad_date'
        WHEN list_bool_or([
            amount NOT SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
                OR try_cast(trim(amount) AS DECIMAL(18, 4)) IS NULL
            FOR amount IN [netsales, qty, sales, cogs, ppn, profit] IF amount IS NOT NULL
        ]) THEN 'bad_number'
    END AS reason,
    line_text
FROM csv_rows
WHERE reason IS NOT NULL
