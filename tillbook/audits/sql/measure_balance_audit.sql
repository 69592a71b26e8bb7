-- Per store month and rule, the rows whose measures do or do not add up.
WITH gaps AS (
    SELECT store_code, tanggal, 'vat' AS rule, abs(sales::DECIMAL(28, 4) - netsales - ppn) AS gap
    FROM dated_sales
    UNION ALL
    SELECT store_code, tanggal, 'profit', abs(netsales::DECIMAL(28, 4) - cogs - profit) FROM dated_sales
)
SELECT store_code, strftime(tanggal, '%Y-%m') AS month, rule,
    count(*) FILTER (gap <= 0.01) AS passed_rows,
    count(*) FILTER (gap > 0.01) AS failed_rows,
    count(*) FILTER (gap IS NULL) AS unknown_rows,
    coalesce(sum(gap) FILTER (gap > 0.01), 0)::DOUBLE AS failed_amount
FROM gaps
GROUP BY ALL
