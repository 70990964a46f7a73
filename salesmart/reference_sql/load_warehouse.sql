WITH seq AS (SELECT file_id, min(n) OVER (PARTITION BY file_name) AS delivery_seq FROM (SELECT file_id, file_name, row_number() OVER (ORDER BY received_at, file_id) AS n FROM extract_files)),
cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
raw_sales AS (SELECT c.file_name, c.extract_date, c.received_at, s.* FROM sales_extract s JOIN cur c ON s.file_id = c.file_id WHERE c.kind = 'sales'),
cs AS (SELECT file_name, file_id, extract_date, received_at, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM raw_sales),
tl AS (SELECT c.file_name, c.file_id, l.line_no, regexp_replace(l.line, '\r$', '') AS line FROM extract_lines l JOIN cur c ON l.file_id = c.file_id WHERE c.kind = 'sales' AND c.form = 'text' AND l.line_no > 1),
kept AS (SELECT * FROM tl WHERE trim(line, ' ') <> '' AND NOT starts_with(line, '#')),
split AS (SELECT file_name, file_id, line_no, regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1) AS f FROM kept),
parsed AS (SELECT file_name, file_id, CAST(line_no AS INTEGER) AS line_no, NULLIF(CASE WHEN length(f[1]) >= 2 AND starts_with(f[1], '"') AND ends_with(f[1], '"') THEN replace(substring(f[1], 2, length(f[1]) - 2), '""', '"') ELSE f[1] END, '') AS sale_date, NULLIF(CASE WHEN length(f[2]) >= 2 AND starts_with(f[2], '"') AND ends_with(f[2], '"') THEN replace(substring(f[2], 2, length(f[2]) - 2), '""', '"') ELSE f[2] END, '') AS flavor_code, NULLIF(CASE WHEN length(f[3]) >= 2 AND starts_with(f[3], '"') AND ends_with(f[3], '"') THEN replace(substring(f[3], 2, length(f[3]) - 2), '""', '"') ELSE f[3] END, '') AS brand, NULLIF(CASE WHEN length(f[4]) >= 2 AND starts_with(f[4], '"') AND ends_with(f[4], '"') THEN replace(substring(f[4], 2, length(f[4]) - 2), '""', '"') ELSE f[4] END, '') AS org_unit, NULLIF(CASE WHEN length(f[5]) >= 2 AND starts_with(f[5], '"') AND ends_with(f[5], '"') THEN replace(substring(f[5], 2, length(f[5]) - 2), '""', '"') ELSE f[5] END, '') AS sales_group, NULLIF(CASE WHEN length(f[6]) >= 2 AND starts_with(f[6], '"') AND ends_with(f[6], '"') THEN replace(substring(f[6], 2, length(f[6]) - 2), '""', '"') ELSE f[6] END, '') AS channel, NULLIF(CASE WHEN length(f[7]) >= 2 AND starts_with(f[7], '"') AND ends_with(f[7], '"') THEN replace(substring(f[7], 2, length(f[7]) - 2), '""', '"') ELSE f[7] END, '') AS package_code, NULLIF(CASE WHEN length(f[8]) >= 2 AND starts_with(f[8], '"') AND ends_with(f[8], '"') THEN replace(substring(f[8], 2, length(f[8]) - 2), '""', '"') ELSE f[8] END, '') AS package_category, NULLIF(CASE WHEN length(f[9]) >= 2 AND starts_with(f[9], '"') AND ends_with(f[9], '"') THEN replace(substring(f[9], 2, length(f[9]) - 2), '""', '"') ELSE f[9] END, '') AS package_name, NULLIF(CASE WHEN length(f[10]) >= 2 AND starts_with(f[10], '"') AND ends_with(f[10], '"') THEN replace(substring(f[10], 2, length(f[10]) - 2), '""', '"') ELSE f[10] END, '') AS amount, NULLIF(CASE WHEN length(f[11]) >= 2 AND starts_with(f[11], '"') AND ends_with(f[11], '"') THEN replace(substring(f[11], 2, length(f[11]) - 2), '""', '"') ELSE f[11] END, '') AS sale_year, NULLIF(CASE WHEN length(f[12]) >= 2 AND starts_with(f[12], '"') AND ends_with(f[12], '"') THEN replace(substring(f[12], 2, length(f[12]) - 2), '""', '"') ELSE f[12] END, '') AS sale_month, NULLIF(CASE WHEN length(f[13]) >= 2 AND starts_with(f[13], '"') AND ends_with(f[13], '"') THEN replace(substring(f[13], 2, length(f[13]) - 2), '""', '"') ELSE f[13] END, '') AS sale_period FROM split),
text_cs AS (SELECT file_name, file_id, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM parsed),
all_landed AS (SELECT file_name, file_id, sale_date, flavor_code, brand, org_unit, sales_group, channel, package_code, package_category, package_name, amount, sale_year, sale_month, sale_period FROM cs WHERE sale_date IS NOT NULL UNION ALL SELECT file_name, file_id, sale_date, flavor_code, brand, org_unit, sales_group, channel, package_code, package_category, package_name, amount, sale_year, sale_month, sale_period FROM text_cs WHERE sale_date IS NOT NULL),
all_refined AS (SELECT CAST(q.delivery_seq * 4294967296 + row_number() OVER (PARTITION BY l.file_id ORDER BY l.sale_date NULLS FIRST, l.flavor_code NULLS FIRST, l.brand NULLS FIRST, l.org_unit NULLS FIRST, l.sales_group NULLS FIRST, l.channel NULLS FIRST, l.package_code NULLS FIRST, l.package_category NULLS FIRST, l.package_name NULLS FIRST, l.amount NULLS FIRST, l.sale_year NULLS FIRST, l.sale_month NULLS FIRST, l.sale_period NULLS FIRST) - 1 AS BIGINT) AS id, l.sale_date, CASE WHEN regexp_full_match(l.flavor_code, '[+-]?[0-9]+') THEN TRY_CAST(l.flavor_code AS INTEGER) END AS flavor_code, l.brand, l.org_unit, l.sales_group, l.channel, l.package_code, l.package_category, l.package_name, CASE WHEN regexp_full_match(l.amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(l.amount AS DECIMAL(18,2)) END AS amount, CASE WHEN regexp_full_match(l.sale_year, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_year AS INTEGER) END AS sale_year, CASE WHEN regexp_full_match(l.sale_month, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_month AS INTEGER) END AS sale_month, CASE WHEN regexp_full_match(l.sale_period, '[+-]?[0-9]+') THEN TRY_CAST(l.sale_period AS INTEGER) END AS sale_period FROM all_landed l JOIN seq q ON l.file_id = q.file_id)
SELECT id, sale_date, flavor_code, brand, org_unit, sales_group, channel, package_code, package_category, package_name, amount, sale_year, sale_month, sale_period FROM all_refined
