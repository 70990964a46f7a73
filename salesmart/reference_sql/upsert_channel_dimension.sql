WITH q AS (SELECT file_id, file_name, row_number() OVER (ORDER BY received_at, file_id) AS seq FROM extract_files WHERE kind = 'channels'),
r AS (SELECT q.seq, q.file_name, trim(regexp_replace(l.channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(l.trade_group, '[^ -~]', '', 'g'), ' ') AS trade_group, trim(regexp_replace(l.trade_type, '[^ -~]', '', 'g'), ' ') AS trade_type FROM channel_lookup l JOIN q ON l.file_id = q.file_id),
f AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY seq, trade_group ASC NULLS LAST, trade_type ASC NULLS LAST) AS rn FROM r WHERE channel IS NOT NULL AND channel <> '')
SELECT CAST(row_number() OVER (ORDER BY seq, channel) AS BIGINT) AS channel_id, channel, trade_group, trade_type, file_name AS first_file_name FROM f WHERE rn = 1
