WITH m AS (SELECT DISTINCT ON (request_id) request_id, ts, channel FROM support_messages)
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       channel, count(*) AS messages
FROM m GROUP BY ALL
