WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
raw_sales AS (SELECT c.file_name, c.extract_date, c.received_at, s.* FROM sales_extract s JOIN cur c ON s.file_id = c.file_id WHERE c.kind = 'sales'),
cs AS (SELECT file_name, file_id, extract_date, received_at, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM raw_sales),
landed AS (SELECT * FROM cs WHERE sale_date IS NOT NULL),
typed AS (SELECT sale_date, CASE WHEN regexp_full_match(flavor_code, '[+-]?[0-9]+') THEN TRY_CAST(flavor_code AS INTEGER) END AS flavor_code, brand, org_unit, sales_group, channel, package_code, package_category, package_name, CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount, CASE WHEN regexp_full_match(sale_year, '[+-]?[0-9]+') THEN TRY_CAST(sale_year AS INTEGER) END AS sale_year, CASE WHEN regexp_full_match(sale_month, '[+-]?[0-9]+') THEN TRY_CAST(sale_month AS INTEGER) END AS sale_month, CASE WHEN regexp_full_match(sale_period, '[+-]?[0-9]+') THEN TRY_CAST(sale_period AS INTEGER) END AS sale_period, file_id, file_name FROM landed)
SELECT 'year' AS field, count(*) FILTER (WHERE sale_year IS NULL) AS null_rows, count(*) FILTER (WHERE sale_year = year(sale_date)) AS agree_rows, count(*) FILTER (WHERE sale_year <> year(sale_date)) AS disagree_rows FROM typed UNION ALL SELECT 'month', count(*) FILTER (WHERE sale_month IS NULL), count(*) FILTER (WHERE sale_month = month(sale_date)), count(*) FILTER (WHERE sale_month <> month(sale_date)) FROM typed
