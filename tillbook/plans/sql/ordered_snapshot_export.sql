-- Each snapshot row with its rank in key order.
SELECT kind, as_of,
    rank() OVER (
        PARTITION BY kind, as_of
        ORDER BY store_code NULLS LAST, store_desc NULLS LAST, directorate_code NULLS LAST,
            directorate_name NULLS LAST, div NULLS LAST, divdesc NULLS LAST, cat NULLS LAST,
            catdesc NULLS LAST, subcat NULLS LAST, subcatdesc NULLS LAST, system NULLS LAST
    ) AS row_position,
    * EXCLUDE (file_name, kind, as_of)
FROM snapshots
