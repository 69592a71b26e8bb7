-- Net sales per year, store and category, month by month.
SELECT year(tanggal)::INTEGER AS sale_year, store_code, cat,
    sum(netsales) FILTER (month(tanggal) = 1)::DOUBLE AS m01,
    sum(netsales) FILTER (month(tanggal) = 2)::DOUBLE AS m02,
    sum(netsales) FILTER (month(tanggal) = 3)::DOUBLE AS m03,
    sum(netsales) FILTER (month(tanggal) = 4)::DOUBLE AS m04,
    sum(netsales) FILTER (month(tanggal) = 5)::DOUBLE AS m05,
    sum(netsales) FILTER (month(tanggal) = 6)::DOUBLE AS m06,
    sum(netsales) FILTER (month(tanggal) = 7)::DOUBLE AS m07,
    sum(netsales) FILTER (month(tanggal) = 8)::DOUBLE AS m08,
    sum(netsales) FILTER (month(tanggal) = 9)::DOUBLE AS m09,
    sum(netsales) FILTER (month(tanggal) = 10)::DOUBLE AS m10,
    sum(netsales) FILTER (month(tanggal) = 11)::DOUBLE AS m11,
    sum(netsales) FILTER (month(tanggal) = 12)::DOUBLE AS m12,
    sum(netsales)::DOUBLE AS year_total
FROM dated_sales
GROUP BY ALL
