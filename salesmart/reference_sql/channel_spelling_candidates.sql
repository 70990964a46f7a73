WITH unmatched AS (
  SELECT channel, count(*) AS sales_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
  FROM {load_warehouse} WHERE channel <> '' AND channel NOT IN (SELECT channel FROM {dim_channel}) GROUP BY channel
)
SELECT u.channel, d.channel AS candidate, CAST(levenshtein(lower(u.channel), lower(d.channel)) AS INTEGER) AS errors, sales_rows, amount
FROM unmatched u JOIN {dim_channel} d ON levenshtein(lower(u.channel), lower(d.channel)) <= 2
