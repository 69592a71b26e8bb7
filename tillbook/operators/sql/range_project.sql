-- Keys and measures of the rows of 2020 up to March 10.
SELECT store_code, store_desc, directorate_code, directorate_name,
    div, divdesc, cat, catdesc, subcat, subcatdesc, system,
    netsales::DOUBLE AS netsales,
    qty::DOUBLE AS qty,
    sales::DOUBLE AS sales,
    cogs::DOUBLE AS cogs,
    ppn::DOUBLE AS ppn,
    profit::DOUBLE AS profit
FROM dated_sales
WHERE tanggal BETWEEN '2020-01-01' AND '2020-03-10'
