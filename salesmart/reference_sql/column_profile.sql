WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
raw_sales AS (SELECT c.file_name, c.extract_date, c.received_at, s.* FROM sales_extract s JOIN cur c ON s.file_id = c.file_id WHERE c.kind = 'sales')
SELECT 'sale_date' AS column_name, CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE sale_date IS NOT NULL AND trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(sale_date)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'flavor_code' AS column_name, CAST(count(*) FILTER (WHERE flavor_code IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE flavor_code IS NOT NULL AND trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(flavor_code)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'brand' AS column_name, CAST(count(*) FILTER (WHERE brand IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE brand IS NOT NULL AND trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(brand)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'org_unit' AS column_name, CAST(count(*) FILTER (WHERE org_unit IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE org_unit IS NOT NULL AND trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(org_unit)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'sales_group' AS column_name, CAST(count(*) FILTER (WHERE sales_group IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE sales_group IS NOT NULL AND trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(sales_group)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE channel IS NOT NULL AND trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(channel)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'package_code' AS column_name, CAST(count(*) FILTER (WHERE package_code IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE package_code IS NOT NULL AND trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(package_code)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'package_category' AS column_name, CAST(count(*) FILTER (WHERE package_category IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE package_category IS NOT NULL AND trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(package_category)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'package_name' AS column_name, CAST(count(*) FILTER (WHERE package_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE package_name IS NOT NULL AND trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(package_name)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE amount IS NOT NULL AND trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(amount)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'sale_year' AS column_name, CAST(count(*) FILTER (WHERE sale_year IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE sale_year IS NOT NULL AND trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(sale_year)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'sale_month' AS column_name, CAST(count(*) FILTER (WHERE sale_month IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE sale_month IS NOT NULL AND trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(sale_month)) AS INTEGER) AS max_length FROM raw_sales
UNION ALL
SELECT 'sale_period' AS column_name, CAST(count(*) FILTER (WHERE sale_period IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE sale_period IS NOT NULL AND trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') = '') AS BIGINT) AS blank_rows, CAST(count(DISTINCT trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ')) AS BIGINT) AS distinct_values, CAST(max(length(sale_period)) AS INTEGER) AS max_length FROM raw_sales
