WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
ch_rows AS (SELECT c.file_name, c.file_id, c.extract_date, c.received_at, trim(regexp_replace(l.channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(l.trade_group, '[^ -~]', '', 'g'), ' ') AS trade_group, trim(regexp_replace(l.trade_type, '[^ -~]', '', 'g'), ' ') AS trade_type FROM channel_lookup l JOIN cur c ON l.file_id = c.file_id WHERE c.kind = 'channels'),
dc_rank AS (SELECT channel, trade_group, trade_type, row_number() OVER (PARTITION BY channel ORDER BY extract_date DESC, received_at DESC, trade_group ASC NULLS LAST, trade_type ASC NULLS LAST) AS rn FROM ch_rows WHERE channel IS NOT NULL AND channel <> ''),
dim_channel AS (SELECT CAST(row_number() OVER (ORDER BY channel) AS BIGINT) AS channel_id, channel, trade_group, trade_type FROM dc_rank WHERE rn = 1)
SELECT * FROM dim_channel
