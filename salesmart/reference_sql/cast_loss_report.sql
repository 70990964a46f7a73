WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
raw_sales AS (SELECT c.file_name, c.extract_date, c.received_at, s.* FROM sales_extract s JOIN cur c ON s.file_id = c.file_id WHERE c.kind = 'sales'),
cs AS (SELECT file_name, file_id, extract_date, received_at, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM raw_sales),
landed AS (SELECT * FROM cs WHERE sale_date IS NOT NULL)
SELECT 'flavor_code' AS column_name, count(l.flavor_code) AS text_rows, count(*) FILTER (WHERE l.flavor_code IS NOT NULL AND (CASE WHEN regexp_full_match(l.flavor_code, '[+-]?[0-9]+') THEN TRY_CAST(l.flavor_code AS INTEGER) END) IS NULL) AS lost_rows, min(l.flavor_code) FILTER (WHERE l.flavor_code IS NOT NULL AND (CASE WHEN regexp_full_match(l.flavor_code, '[+-]?[0-9]+') THEN TRY_CAST(l.flavor_code AS INTEGER) END) IS NULL) AS example FROM landed l
UNION ALL
SELECT 'amount' AS column_name, count(l.amount) AS text_rows, count(*) FILTER (WHERE l.amount IS NOT NULL AND (CASE WHEN regexp_full_match(l.amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.amount AS DECIMAL(18,2)) END) IS NULL) AS lost_rows, min(l.amount) FILTER (WHERE l.amount IS NOT NULL AND (CASE WHEN regexp_full_match(l.amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.amount AS DECIMAL(18,2)) END) IS NULL) AS example FROM landed l
UNION ALL
SELECT 'sale_year' AS column_name, count(l.sale_year) AS text_rows, count(*) FILTER (WHERE l.sale_year IS NOT NULL AND (CASE WHEN regexp_full_match(l.sale_year, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_year AS INTEGER) END) IS NULL) AS lost_rows, min(l.sale_year) FILTER (WHERE l.sale_year IS NOT NULL AND (CASE WHEN regexp_full_match(l.sale_year, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_year AS INTEGER) END) IS NULL) AS example FROM landed l
UNION ALL
SELECT 'sale_month' AS column_name, count(l.sale_month) AS text_rows, count(*) FILTER (WHERE l.sale_month IS NOT NULL AND (CASE WHEN regexp_full_match(l.sale_month, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_month AS INTEGER) END) IS NULL) AS lost_rows, min(l.sale_month) FILTER (WHERE l.sale_month IS NOT NULL AND (CASE WHEN regexp_full_match(l.sale_month, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_month AS INTEGER) END) IS NULL) AS example FROM landed l
UNION ALL
SELECT 'sale_period' AS column_name, count(l.sale_period) AS text_rows, count(*) FILTER (WHERE l.sale_period IS NOT NULL AND (CASE WHEN regexp_full_match(l.sale_period, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_period AS INTEGER) END) IS NULL) AS lost_rows, min(l.sale_period) FILTER (WHERE l.sale_period IS NOT NULL AND (CASE WHEN regexp_full_match(l.sale_period, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_period AS INTEGER) END) IS NULL) AS example FROM landed l
