WITH current_files AS (
  SELECT * FROM extract_files WHERE kind = 'channels'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
),
snapshots AS (
  SELECT DISTINCT extract_date, trim(regexp_replace(channel, '[^ -~]', '', 'g'), ' ') AS channel,
    trim(regexp_replace(trade_group, '[^ -~]', '', 'g'), ' ') AS trade_group, trim(regexp_replace(trade_type, '[^ -~]', '', 'g'), ' ') AS trade_type
  FROM channel_lookup JOIN current_files USING (file_id)
),
sales AS (SELECT *, (SELECT max(extract_date) FROM current_files WHERE extract_date <= sale_date) AS snapshot FROM {load_warehouse})
SELECT id, sale_date, s.channel, sales_group, flavor_code, brand, org_unit, amount, trade_group, trade_type
FROM sales s LEFT JOIN snapshots l ON s.channel = l.channel AND s.channel <> '' AND s.snapshot = l.extract_date
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY coalesce(trade_group = sales_group, false) DESC, trade_group NULLS LAST, trade_type NULLS LAST) = 1
