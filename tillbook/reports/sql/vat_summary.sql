-- Monthly VAT and its running total for the year.
WITH months AS (
    SELECT store_code, system, strftime(tanggal, '%Y-%m') AS month,
        coalesce(sum(netsales) FILTER (ppn <> 0), 0)::DOUBLE AS taxed_netsales,
        coalesce(sum(netsales) FILTER (ppn = 0), 0)::DOUBLE AS exempt_netsales,
        coalesce(sum(netsales) FILTER (ppn IS NULL), 0)::DOUBLE AS unknown_netsales,
        coalesce(sum(ppn) FILTER (ppn > 0), 0)::DOUBLE AS ppn_charged,
        coalesce(sum(-ppn) FILTER (ppn < 0), 0)::DOUBLE AS ppn_refunded,
        coalesce(sum(ppn), 0) AS balance
    FROM dated_sales
    GROUP BY ALL
)
SELECT * EXCLUDE (balance),
    (sum(balance) OVER (PARTITION BY store_code, system, month[1:4] ORDER BY month))::DOUBLE AS ppn_ytd
FROM months
