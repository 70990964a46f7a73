WITH ad AS (SELECT f.file_id, f.file_name, f.received_at, s.* EXCLUDE (file_id) FROM sales_extract s JOIN extract_files f ON s.file_id = f.file_id WHERE f.kind = 'sales' AND f.form = 'fields'),
adl AS (SELECT file_id, file_name, received_at, CASE WHEN regexp_full_match(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' '), '%m/%d/%Y')::DATE END AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM ad)
, v AS (SELECT file_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) AS rk FROM extract_files WHERE kind = 'sales' AND form = 'fields'),
names AS (SELECT file_name FROM v WHERE rk = 2),
b AS (SELECT a.file_name, a.sale_date, count(*) AS n, CAST(sum(CASE WHEN regexp_full_match(a.amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a.amount AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS amt FROM adl a JOIN v ON a.file_id = v.file_id WHERE v.rk = 2 AND a.sale_date IS NOT NULL GROUP BY ALL),
c AS (SELECT a.file_name, a.sale_date, count(*) AS n, CAST(sum(CASE WHEN regexp_full_match(a.amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(a.amount AS DECIMAL(18,2)) END) AS DECIMAL(38,2)) AS amt FROM adl a JOIN v ON a.file_id = v.file_id WHERE v.rk = 1 AND v.file_name IN (SELECT file_name FROM names) AND a.sale_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.file_name, c.file_name) AS file_name, coalesce(b.sale_date, c.sale_date) AS sale_date, CAST(coalesce(b.n, 0) AS BIGINT) AS rows_before, b.amt AS amount_before, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_after, c.amt AS amount_after FROM b FULL OUTER JOIN c ON b.file_name = c.file_name AND b.sale_date = c.sale_date
