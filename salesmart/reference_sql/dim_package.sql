WITH seq AS (SELECT file_id, min(n) OVER (PARTITION BY file_name) AS delivery_seq FROM (SELECT file_id, file_name, row_number() OVER (ORDER BY received_at, file_id) AS n FROM extract_files)),
cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
raw_sales AS (SELECT c.file_name, c.extract_date, c.received_at, s.* FROM sales_extract s JOIN cur c ON s.file_id = c.file_id WHERE c.kind = 'sales'),
cs AS (SELECT file_name, file_id, extract_date, received_at, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM raw_sales),
landed AS (SELECT * FROM cs WHERE sale_date IS NOT NULL),
refined AS (SELECT CAST(q.delivery_seq * 4294967296 + row_number() OVER (PARTITION BY l.file_id ORDER BY l.sale_date NULLS FIRST, l.flavor_code NULLS FIRST, l.brand NULLS FIRST, l.org_unit NULLS FIRST, l.sales_group NULLS FIRST, l.channel NULLS FIRST, l.package_code NULLS FIRST, l.package_category NULLS FIRST, l.package_name NULLS FIRST, l.amount NULLS FIRST, l.sale_year NULLS FIRST, l.sale_month NULLS FIRST, l.sale_period NULLS FIRST) - 1 AS BIGINT) AS id, l.sale_date, CASE WHEN regexp_full_match(l.flavor_code, '[+-]?[0-9]+') THEN TRY_CAST(l.flavor_code AS INTEGER) END AS flavor_code, l.brand, l.org_unit, l.sales_group, l.channel, l.package_code, l.package_category, l.package_name, CASE WHEN regexp_full_match(l.amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.amount AS DECIMAL(18,2)) END AS amount, CASE WHEN regexp_full_match(l.sale_year, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_year AS INTEGER) END AS sale_year, CASE WHEN regexp_full_match(l.sale_month, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_month AS INTEGER) END AS sale_month, CASE WHEN regexp_full_match(l.sale_period, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_period AS INTEGER) END AS sale_period, l.file_id, l.file_name FROM landed l JOIN seq q ON l.file_id = q.file_id),
dim_package AS (SELECT CAST(row_number() OVER (ORDER BY package_code NULLS FIRST, package_category NULLS FIRST, package_name NULLS FIRST) AS BIGINT) AS package_id, package_code, package_category, package_name FROM (SELECT DISTINCT package_code, package_category, package_name FROM refined))
SELECT * FROM dim_package
