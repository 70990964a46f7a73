WITH -- With each delivery under a name of its own, the warehouse holds the rows of them all; ids start with the delivery's position.
every AS (
  WITH extract_files AS (SELECT * REPLACE (CAST(file_id AS VARCHAR) AS file_name) FROM main.extract_files)
  SELECT *, id // 4294967296 AS seq FROM {load_warehouse}
),
deliveries AS (SELECT *, row_number() OVER (ORDER BY received_at, file_id) AS seq FROM extract_files),
ordered AS (SELECT *, lag(seq) OVER (PARTITION BY file_name ORDER BY seq) AS before FROM deliveries WHERE kind = 'sales'),
copies AS (SELECT seq, sale_date, flavor_code, brand, org_unit, sales_group, channel, package_code, package_category, package_name, amount, sale_year, sale_month, sale_period, count(*) AS n FROM every GROUP BY ALL),
moved AS (
  SELECT o.seq, c.* EXCLUDE (seq) FROM copies c JOIN ordered o ON c.seq = o.seq
  UNION ALL
  SELECT o.seq, c.* EXCLUDE (seq) REPLACE (-n AS n) FROM copies c JOIN ordered o ON c.seq = o.before
)
SELECT o.file_id, o.file_name, o.received_at, sale_date, flavor_code, brand, org_unit, sales_group, channel, package_code, package_category, package_name, amount, sale_year, sale_month, sale_period, CAST(sum(n) AS BIGINT) AS change
FROM moved m JOIN ordered o ON m.seq = o.seq
GROUP BY ALL HAVING sum(n) <> 0
