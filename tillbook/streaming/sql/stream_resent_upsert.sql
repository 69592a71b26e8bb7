-- Per store day, the totals of its latest resend or else of its first delivery.
WITH standing AS (
    SELECT *, source_file AS resent_file FROM dated_resends
    UNION ALL BY NAME
    SELECT * FROM dated_sales ANTI JOIN dated_resends USING (store_code, tanggal) WHERE store_code IS NOT NULL
)
SELECT store_code, tanggal, resent_file, count(*) AS row_count,
    sum(netsales)::DOUBLE AS netsales,
    sum(qty)::DOUBLE AS qty,
    sum(sales)::DOUBLE AS sales,
    sum(cogs)::DOUBLE AS cogs,
    sum(ppn)::DOUBLE AS ppn,
    sum(profit)::DOUBLE AS profit
FROM standing
GROUP BY ALL
