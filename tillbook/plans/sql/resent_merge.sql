-- The latest delivery of each resent store day, and the first deliveries of all others.
WITH winners AS (
    SELECT * FROM resent_sales
    WHERE store_code IS NOT NULL AND length(tanggal) = 10 AND try_cast(tanggal AS DATE)::VARCHAR = tanggal
    QUALIFY rank() OVER (PARTITION BY store_code, tanggal ORDER BY landed_at DESC, source_file DESC) = 1
)
SELECT * FROM article_sales ANTI JOIN winners USING (store_code, tanggal)
UNION ALL
SELECT * FROM winners
