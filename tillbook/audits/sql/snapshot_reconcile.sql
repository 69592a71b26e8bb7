-- Year to date less last month's closing year to date less month to date, where not zero.
WITH checked AS (
    SELECT as_of AS checked_on, if(month(as_of) > 1, date_trunc('month', as_of)::DATE - 1, NULL) AS opened_on
    FROM snapshots
    GROUP BY as_of
    HAVING count(DISTINCT kind) = 2
), totals AS (
    SELECT checked_on, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        coalesce(sum(netsales20) FILTER (kind = 'ytd' AND as_of = checked_on), 0) AS ytd_value,
        coalesce(sum(netsales20) FILTER (as_of = opened_on), 0) AS opening_value,
        coalesce(sum(netsales20) FILTER (kind = 'mtd'), 0) AS mtd_value
    FROM checked JOIN snapshots ON as_of = checked_on OR (as_of = opened_on AND kind = 'ytd')
    WHERE opened_on IS NULL OR opened_on IN (SELECT as_of FROM snapshots WHERE kind = 'ytd')
    GROUP BY ALL
)
SELECT checked_on AS as_of, * EXCLUDE (checked_on),
    round(ytd_value - opening_value - mtd_value, 4) AS difference
FROM totals
WHERE abs(difference) > 0.05
