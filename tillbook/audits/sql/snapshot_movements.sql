-- Each snapshot's groups against those of the snapshot before it.
WITH steps AS (
    SELECT kind AS step_kind, as_of AS step,
        lag(as_of) OVER (
            PARTITION BY kind, date_trunc(if(kind = 'ytd', 'year', 'month'), as_of)::DATE ORDER BY as_of
        ) AS prev_as_of
    FROM (SELECT DISTINCT kind, as_of FROM snapshots)
), changes AS (
    SELECT kind, step, prev_as_of, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system,
        CASE
            WHEN min(as_of) = step THEN 'added'
            WHEN max(as_of) < step THEN 'removed'
            ELSE 'changed'
        END AS movement,
        round(coalesce(sum(if(as_of = step, netsales20, -netsales20)), 0), 4) AS netsales_change,
        round(coalesce(sum(if(as_of = step, qty20, -qty20)), 0), 4) AS qty_change,
        round(coalesce(sum(if(as_of = step, profit20, -profit20)), 0), 4) AS profit_change
    FROM steps JOIN snapshots ON kind = step_kind AND (as_of = step OR as_of = prev_as_of)
    GROUP BY kind, step, prev_as_of, store_code, store_desc, directorate_code, directorate_name,
        div, divdesc, cat, catdesc, subcat, subcatdesc, system
)
SELECT * RENAME (step AS as_of)
FROM changes
WHERE movement <> 'changed' OR netsales_change <> 0 OR qty_change <> 0 OR profit_change <> 0
