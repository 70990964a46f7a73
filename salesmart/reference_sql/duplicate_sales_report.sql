WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
per AS (SELECT s.file_id, count(*) AS rows, count(DISTINCT (s.sale_date, s.flavor_code, s.brand, s.org_unit, s.sales_group, s.channel, s.package_code, s.package_category, s.package_name, s.amount, s.sale_year, s.sale_month, s.sale_period)) AS d FROM sales_extract s GROUP BY s.file_id)
SELECT c.file_name, CAST(p.rows AS BIGINT) AS rows, CAST(p.d AS BIGINT) AS distinct_rows, CAST(p.rows - p.d AS BIGINT) AS repeated_rows FROM cur c JOIN per p ON c.file_id = p.file_id WHERE c.kind = 'sales' AND c.form = 'fields'
