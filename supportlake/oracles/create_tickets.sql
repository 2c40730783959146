WITH c AS (SELECT DISTINCT ON (request_id, call_seq) * FROM tool_calls WHERE tool = 'escalate_to_human'),
j AS (SELECT *, CASE WHEN json_valid(args) AND json_type(args) = 'OBJECT' THEN args END AS a FROM c),
v AS (
  SELECT request_id, call_seq,
         CASE WHEN json_type(a, '$.customer_email') = 'VARCHAR' THEN a ->> '$.customer_email' END AS customer_email,
         CASE WHEN json_type(a, '$.issue_summary') = 'VARCHAR' THEN a ->> '$.issue_summary' END AS issue_summary,
         coalesce(CASE WHEN json_type(a, '$.order_id') <> 'NULL' THEN a ->> '$.order_id' END, 'N/A') AS order_id,
         coalesce(CASE WHEN json_type(a, '$.urgency') <> 'NULL' THEN a ->> '$.urgency' END, 'normal') AS urgency
  FROM j WHERE a IS NOT NULL),
t AS (SELECT 'TKT-' || upper(substr(sha256(request_id || '#' || CAST(call_seq AS VARCHAR)), 1, 16)) AS ticket_id, *
      FROM v WHERE customer_email IS NOT NULL AND issue_summary IS NOT NULL)
SELECT ticket_id, request_id, call_seq, customer_email, order_id, issue_summary, urgency,
       CASE WHEN urgency = 'urgent' THEN 15 ELSE 120 END AS response_minutes,
       '[ESCALATION] ' || ticket_id || ' | ' || upper(urgency) || ' | ' || customer_email || ' | ' || order_id
         || ' | ' || issue_summary AS log_line,
       'Ticket ' || ticket_id || ' created with ' || urgency || ' priority. A human agent will reach out to '
         || customer_email || ' within ' || CASE WHEN urgency = 'urgent' THEN '15 minutes' ELSE '2 hours' END
         || '.' AS reply
FROM t
