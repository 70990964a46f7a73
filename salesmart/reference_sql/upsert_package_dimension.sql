WITH ad AS (SELECT f.file_id, f.file_name, f.received_at, s.* EXCLUDE (file_id) FROM sales_extract s JOIN extract_files f ON s.file_id = f.file_id WHERE f.kind = 'sales' AND f.form = 'fields'),
adl AS (SELECT file_id, file_name, received_at, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM ad)
, q AS (SELECT file_id, row_number() OVER (ORDER BY received_at, file_id) AS seq FROM extract_files WHERE kind = 'sales' AND form = 'fields'),
p AS (SELECT DISTINCT q.seq, a.file_name, a.package_code, a.package_category, a.package_name FROM adl a JOIN q ON a.file_id = q.file_id WHERE a.sale_date IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY package_code, package_category, package_name ORDER BY seq) AS rn FROM p)
SELECT CAST(row_number() OVER (ORDER BY seq, package_code NULLS FIRST, package_category NULLS FIRST, package_name NULLS FIRST) AS BIGINT) AS package_id, package_code, package_category, package_name, file_name AS first_file_name FROM f WHERE rn = 1
