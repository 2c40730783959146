WITH m AS (SELECT DISTINCT ON (request_id) request_id, lower(text) AS t FROM support_messages WHERE text IS NOT NULL),
cues AS (SELECT * FROM (VALUES ('talk to a human', 3), ('human', 2), ('manager', 2), ('a person', 2),
                               ('escalate', 2), ('worst', 2), ('इंसान', 2), ('frustrated', 1),
                               ('nobody replies', 1), ('damaged', 1), ('बुरा', 1)) v(cue, lvl)),
h AS (SELECT m.request_id, cues.cue, cues.lvl FROM m JOIN cues ON contains(m.t, cues.cue))
SELECT request_id, (['low', 'normal', 'high', 'urgent'])[max(lvl) + 1] AS urgency,
       list_sort(list_distinct(list(cue))) AS cues
FROM h GROUP BY request_id
