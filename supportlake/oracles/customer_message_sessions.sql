WITH m AS (SELECT DISTINCT ON (request_id) request_id, ts, customer_email FROM support_messages
           WHERE customer_email IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM m WINDOW w AS (PARTITION BY customer_email ORDER BY ts)),
s AS (SELECT *, sum(new) OVER (PARTITION BY customer_email ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT customer_email, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM s GROUP BY customer_email, sid
