-- The data lines of the sales files, with each field looked up by its name in the header.
SELECT *,
    fields[list_position(header_names, 'tanggal')] AS tanggal,
    fields[list_position(header_names, 'store_code')] AS store_code,
    fields[list_position(header_names, 'store_desc')] AS store_desc,
    fields[list_position(header_names, 'directorate_code')] AS directorate_code,
    fields[list_position(header_names, 'directorate_name')] AS directorate_name,
    fields[list_position(header_names, 'div')] AS div,
    fields[list_position(header_names, 'divdesc')] AS divdesc,
    fields[list_position(header_names, 'cat')] AS cat,
    fields[list_position(header_names, 'catdesc')] AS catdesc,
    fields[list_position(header_names, 'subcat')] AS subcat,
    fields[list_position(header_names, 'subcatdesc')] AS subcatdesc,
    fields[list_position(header_names, 'system')] AS system,
    fields[list_position(header_names, 'article_code')] AS article_code,
    fields[list_position(header_names, 'article_desc')] AS article_desc,
    fields[list_position(header_names, 'netsales')] AS netsales,
    fields[list_position(header_names, 'qty')] AS qty,
    fields[list_position(header_names, 'sales')] AS sales,
    fields[list_position(header_names, 'cogs')] AS cogs,
    fields[list_position(header_names, 'ppn')] AS ppn,
    fields[list_position(header_names, 'profit')] AS profit
FROM csv_fields
WHERE is_data AND file_name GLOB 'sales_article_[0-9][0-9]*.csv'
