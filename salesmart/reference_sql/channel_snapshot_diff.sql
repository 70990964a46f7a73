WITH cur AS (SELECT * FROM extract_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1),
ch_rows AS (SELECT c.file_name, c.file_id, c.extract_date, c.received_at, trim(regexp_replace(l.channel, '[^ -~]', '', 'g'), ' ') AS channel, trim(regexp_replace(l.trade_group, '[^ -~]', '', 'g'), ' ') AS trade_group, trim(regexp_replace(l.trade_type, '[^ -~]', '', 'g'), ' ') AS trade_type FROM channel_lookup l JOIN cur c ON l.file_id = c.file_id WHERE c.kind = 'channels'),
snaps AS (SELECT file_id, file_name, extract_date, row_number() OVER (ORDER BY extract_date, received_at, file_id) AS snap FROM cur WHERE kind = 'channels'),
m AS (SELECT s.snap, r.channel, list_sort(list_distinct(list(struct_pack(g := coalesce(r.trade_group, chr(1)), t := coalesce(r.trade_type, chr(1)))))) AS pairs FROM ch_rows r JOIN snaps s ON r.file_id = s.file_id WHERE r.channel IS NOT NULL AND r.channel <> '' GROUP BY s.snap, r.channel),
j AS (SELECT coalesce(a.snap, b.snap + 1) AS snap, coalesce(a.channel, b.channel) AS channel, CASE WHEN b.channel IS NULL THEN 'added' WHEN a.channel IS NULL THEN 'removed' WHEN a.pairs <> b.pairs THEN 'changed' END AS change FROM m a FULL OUTER JOIN m b ON a.snap = b.snap + 1 AND a.channel = b.channel)
SELECT s.file_name, s.extract_date, j.channel, j.change FROM j JOIN snaps s ON j.snap = s.snap WHERE j.change IS NOT NULL
