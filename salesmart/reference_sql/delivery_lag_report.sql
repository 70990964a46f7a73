WITH d AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS o, date_diff('day', extract_date, CAST(received_at AS DATE)) AS lag FROM extract_files WHERE kind = 'sales')
SELECT CAST(date_trunc('month', extract_date) AS DATE) AS month_start, count(*) AS deliveries, count(*) FILTER (WHERE o > 1) AS redeliveries, count(*) FILTER (WHERE lag > 1) AS late_deliveries, CAST(max(lag) AS INTEGER) AS max_lag_days FROM d GROUP BY 1
