-- Store days far from the median of their weekday. The wider scale keeps both medians exact.
WITH days AS (
    SELECT store_code, tanggal, sum(netsales)::DECIMAL(34, 6) AS total
    FROM dated_sales
    GROUP BY ALL
    HAVING total IS NOT NULL
), centred AS (
    SELECT *, count(*) OVER peers AS peer_days, median(total) OVER peers AS usual
    FROM days
    WINDOW peers AS (PARTITION BY store_code, year(tanggal), dayofweek(tanggal))
), spread AS (
    SELECT *,
        median(abs(total - usual)) OVER (PARTITION BY store_code, year(tanggal), dayofweek(tanggal))
            AS deviation
    FROM centred
)
SELECT store_code, tanggal, total::DOUBLE AS netsales, peer_days::INTEGER AS peer_days,
    usual::DOUBLE AS median_netsales, deviation::DOUBLE AS mad,
    (total - usual)::DOUBLE / deviation::DOUBLE AS score
FROM spread
WHERE peer_days >= 8 AND deviation > 0 AND abs(total - usual) > 5 * deviation
