WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
raw_sales AS (SELECT c.file_name, c.extract_date, c.received_at, s.* FROM sales_extract s JOIN cur c ON s.file_id = c.file_id WHERE c.kind = 'sales'),
ch_rows AS (SELECT c.file_name, c.file_id, c.extract_date, c.received_at, trim(regexp_replace(l.channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(l.trade_group, '[^ -~]', '', 'g'), ' ') AS trade_group, trim(regexp_replace(l.trade_type, '[^ -~]', '', 'g'), ' ') AS trade_type FROM channel_lookup l JOIN cur c ON l.file_id = c.file_id WHERE c.kind = 'channels'),
s AS (SELECT trim(regexp_replace(sale_date, '[^ -~]', '', 'g'), ' ') AS sale_date, trim(regexp_replace(flavor_code, '[^ -~]', '', 'g'), ' ') AS flavor_code, trim(regexp_replace(brand, '[^ -~]', '', 'g'), ' ') AS brand, trim(regexp_replace(org_unit, '[^ -~]', '', 'g'), ' ') AS org_unit, trim(regexp_replace(sales_group, '[^ -~]', '', 'g'), ' ') AS sales_group, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(package_code, '[^ -~]', '', 'g'), ' ') AS package_code, trim(regexp_replace(package_category, '[^ -~]', '', 'g'), ' ') AS package_category, trim(regexp_replace(package_name, '[^ -~]', '', 'g'), ' ') AS package_name, trim(regexp_replace(amount, '[^ -~]', '', 'g'), ' ') AS amount, trim(regexp_replace(sale_year, '[^ -~]', '', 'g'), ' ') AS sale_year, trim(regexp_replace(sale_month, '[^ -~]', '', 'g'), ' ') AS sale_month, trim(regexp_replace(sale_period, '[^ -~]', '', 'g'), ' ') AS sale_period FROM raw_sales),
latest AS (SELECT file_id FROM cur WHERE kind = 'channels' ORDER BY extract_date DESC, received_at DESC, file_id DESC LIMIT 1),
ch AS (SELECT channel, trade_group, trade_type FROM ch_rows WHERE file_id IN (SELECT file_id FROM latest))
SELECT s.sale_date, s.flavor_code, s.brand, s.org_unit, s.sales_group, s.channel, s.package_code, s.package_category, s.package_name, s.amount, s.sale_year, s.sale_month, s.sale_period, ch.trade_group, ch.trade_type FROM s JOIN ch ON s.channel = ch.channel
