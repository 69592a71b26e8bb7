-- The days between two successive days of a store.
WITH present AS (
    SELECT DISTINCT store_code, tanggal FROM dated_sales WHERE store_code IS NOT NULL
), gaps AS (
    SELECT store_code, tanggal + 1 AS gap_from,
        lead(tanggal) OVER (PARTITION BY store_code ORDER BY tanggal) - 1 AS gap_to
    FROM present
)
SELECT store_code, gap_from, gap_to, (gap_to - gap_from + 1)::INTEGER AS gap_days,
    count(tanggal)::INTEGER AS chain_active_days
FROM gaps LEFT JOIN (SELECT DISTINCT tanggal FROM present) ON tanggal BETWEEN gap_from AND gap_to
WHERE gap_from <= gap_to
GROUP BY ALL
