-- Every CSV line with its unquoted fields, beside the header of its file.
SELECT *,
    line_no > min(line_no) OVER file AND trim(line_text, ' ') <> '' AS is_data,
    arg_min(line_text, line_no) OVER file AS header,
    arg_min(fields, line_no) OVER file AS header_names
FROM (
    SELECT *, [
        nullif(if(field LIKE '"%"', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines
)
WINDOW file AS (PARTITION BY file_name)
