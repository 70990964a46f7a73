WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
ch_rows AS (SELECT c.file_name, c.file_id, c.extract_date, c.received_at, trim(regexp_replace(l.channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(l.trade_group, '[^ -~]', '', 'g'), ' ') AS trade_group, trim(regexp_replace(l.trade_type, '[^ -~]', '', 'g'), ' ') AS trade_type FROM channel_lookup l JOIN cur c ON l.file_id = c.file_id WHERE c.kind = 'channels')
SELECT channel AS trade_channel_description, trade_group AS trade_group_description, min(trade_type) AS trade_type_description, CAST(row_number() OVER (ORDER BY channel NULLS FIRST, trade_group NULLS FIRST) AS BIGINT) AS channel_key FROM ch_rows GROUP BY channel, trade_group
