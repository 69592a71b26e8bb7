-- Per file, the rows with and without a real date, and the totals of the former.
SELECT source_file, count(sale_date) AS loaded_rows, count(*) - count(sale_date) AS quarantined_rows,
    min(sale_date) AS first_date, max(sale_date) AS last_date,
    sum(netsales_amount) FILTER (sale_date IS NOT NULL)::DOUBLE AS netsales,
    sum(qty_amount) FILTER (sale_date IS NOT NULL)::DOUBLE AS qty,
    sum(sales_amount) FILTER (sale_date IS NOT NULL)::DOUBLE AS sales,
    sum(cogs_amount) FILTER (sale_date IS NOT NULL)::DOUBLE AS cogs,
    sum(ppn_amount) FILTER (sale_date IS NOT NULL)::DOUBLE AS ppn,
    sum(profit_amount) FILTER (sale_date IS NOT NULL)::DOUBLE AS profit
FROM parsed_sales
GROUP BY ALL
