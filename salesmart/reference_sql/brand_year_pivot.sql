WITH seq AS (SELECT file_id, min(n) OVER (PARTITION BY file_name) AS delivery_seq FROM (SELECT file_id, file_name, row_number() OVER (ORDER BY received_at, file_id) AS n FROM extract_files)),
cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
raw_sales AS (SELECT c.file_name, c.extract_date, c.received_at, s.* FROM sales_extract s JOIN cur c ON s.file_id = c.file_id WHERE c.kind = 'sales'),
cs AS (SELECT file_name, file_id, extract_date, received_at, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM raw_sales),
landed AS (SELECT * FROM cs WHERE sale_date IS NOT NULL),
refined AS (SELECT CAST(q.delivery_seq * 4294967296 + row_number() OVER (PARTITION BY l.file_id ORDER BY l.sale_date NULLS FIRST, l.flavor_code NULLS FIRST, l.brand NULLS FIRST, l.org_unit NULLS FIRST, l.sales_group NULLS FIRST, l.channel NULLS FIRST, l.package_code NULLS FIRST, l.package_category NULLS FIRST, l.package_name NULLS FIRST, l.amount NULLS FIRST, l.sale_year NULLS FIRST, l.sale_month NULLS FIRST, l.sale_period NULLS FIRST) - 1 AS BIGINT) AS id, l.sale_date, CASE WHEN regexp_full_match(l.flavor_code, '[+-]?[0-9]+') THEN TRY_CAST(l.flavor_code AS INTEGER) END AS flavor_code, l.brand, l.org_unit, l.sales_group, l.channel, l.package_code, l.package_category, l.package_name, CASE WHEN regexp_full_match(l.amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.amount AS DECIMAL(18,2)) END AS amount, CASE WHEN regexp_full_match(l.sale_year, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_year AS INTEGER) END AS sale_year, CASE WHEN regexp_full_match(l.sale_month, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_month AS INTEGER) END AS sale_month, CASE WHEN regexp_full_match(l.sale_period, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_period AS INTEGER) END AS sale_period, l.file_id, l.file_name FROM landed l JOIN seq q ON l.file_id = q.file_id),
ch_rows AS (SELECT c.file_name, c.file_id, c.extract_date, c.received_at, trim(regexp_replace(l.channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(l.trade_group, '[^ -~]', '', 'g'), ' ') AS trade_group, trim(regexp_replace(l.trade_type, '[^ -~]', '', 'g'), ' ') AS trade_type FROM channel_lookup l JOIN cur c ON l.file_id = c.file_id WHERE c.kind = 'channels'),
dc_rank AS (SELECT channel, trade_group, trade_type, row_number() OVER (PARTITION BY channel ORDER BY extract_date DESC, received_at DESC, trade_group ASC NULLS LAST, trade_type ASC NULLS LAST) AS rn FROM ch_rows WHERE channel IS NOT NULL AND channel <> ''),
dim_channel AS (SELECT CAST(row_number() OVER (ORDER BY channel) AS BIGINT) AS channel_id, channel, trade_group, trade_type FROM dc_rank WHERE rn = 1),
dp_counts AS (SELECT flavor_code, brand, count(*) AS n FROM refined WHERE flavor_code IS NOT NULL GROUP BY ALL),
dim_product AS (SELECT flavor_code, max(CASE WHEN rn = 1 THEN brand END) AS brand FROM (SELECT flavor_code, brand, row_number() OVER (PARTITION BY flavor_code ORDER BY (brand IS NULL), n DESC, brand) AS rn FROM dp_counts) GROUP BY flavor_code),
dim_package AS (SELECT CAST(row_number() OVER (ORDER BY package_code NULLS FIRST, package_category NULLS FIRST, package_name NULLS FIRST) AS BIGINT) AS package_id, package_code, package_category, package_name FROM (SELECT DISTINCT package_code, package_category, package_name FROM refined)),
dim_date AS (SELECT CAST(d AS DATE) AS sale_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day FROM (SELECT unnest(generate_series(min(sale_date)::TIMESTAMP, max(sale_date)::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM refined) WHERE d IS NOT NULL),
fact AS (SELECT r.id AS sale_id, r.sale_date, r.org_unit, r.flavor_code, r.brand, dc.channel_id, dp.package_id, r.amount, r.sale_year, r.sale_month, r.sale_period, r.channel, r.package_code, r.package_category, r.package_name FROM refined r LEFT JOIN dim_channel dc ON r.channel = dc.channel LEFT JOIN dim_package dp ON r.package_code IS NOT DISTINCT FROM dp.package_code AND r.package_category IS NOT DISTINCT FROM dp.package_category AND r.package_name IS NOT DISTINCT FROM dp.package_name),
star AS (SELECT f.sale_id, f.sale_date, dd.year, dd.quarter, dd.month, f.flavor_code, f.brand, pr.brand AS product_brand, f.org_unit, dc.channel, dc.trade_group, dc.trade_type, dp.package_code, dp.package_category, dp.package_name, f.amount FROM fact f LEFT JOIN dim_date dd ON f.sale_date = dd.sale_date LEFT JOIN dim_product pr ON f.flavor_code = pr.flavor_code LEFT JOIN dim_channel dc ON f.channel_id = dc.channel_id LEFT JOIN dim_package dp ON f.package_id = dp.package_id)
SELECT product_brand, CAST(sum(amount) FILTER (WHERE year(sale_date) = 2019) AS DECIMAL(38,2)) AS amount_2019, CAST(sum(amount) FILTER (WHERE year(sale_date) = 2020) AS DECIMAL(38,2)) AS amount_2020, CAST(sum(amount) FILTER (WHERE year(sale_date) = 2021) AS DECIMAL(38,2)) AS amount_2021 FROM star WHERE product_brand IS NOT NULL GROUP BY product_brand
