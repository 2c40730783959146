WITH m AS (SELECT DISTINCT ON (request_id) request_id, ts, lower(text) AS t FROM support_messages
           WHERE text IS NOT NULL),
cues AS (SELECT * FROM (VALUES ('talk to a human', 3), ('human', 2), ('manager', 2), ('a person', 2),
                               ('escalate', 2), ('worst', 2), ('इंसान', 2), ('frustrated', 1),
                               ('nobody replies', 1), ('damaged', 1), ('बुरा', 1)) v(cue, lvl)),
f AS (SELECT m.request_id, any_value(m.ts) AS ts, max(cues.lvl) AS lvl
      FROM m JOIN cues ON contains(m.t, cues.cue) GROUP BY m.request_id),
w AS (SELECT f.*, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL (15 * k) MINUTE AS window_start
      FROM f, range(4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS flagged,
       count(*) FILTER (WHERE lvl = 3) AS urgent
FROM w GROUP BY window_start
