WITH c AS (SELECT DISTINCT ON (request_id, call_seq) * FROM tool_calls),
v AS (SELECT *, CASE WHEN json_valid(args) THEN args END AS a FROM c),
j AS (SELECT *, json_type(a) = 'OBJECT' AS is_obj FROM v),
req AS (SELECT * FROM (VALUES
  ('get_order_status', ['order_id_input']), ('get_customer_profile', ['email_input']),
  ('get_recent_orders', ['email_input', 'max_orders']), ('check_product_stock', ['product_id_input']),
  ('check_return_eligibility', ['order_id_input']), ('search_products', ['query']),
  ('search_knowledge_base', ['query']), ('escalate_to_human', ['customer_email', 'issue_summary'])) t(tool, args)),
e AS (
  SELECT j.request_id, j.call_seq, j.tool,
         CASE WHEN req.tool IS NULL THEN 'unknown_tool'
              WHEN j.args IS NULL THEN 'null_args'
              WHEN NOT coalesce(j.is_obj, false) THEN 'bad_json'
              WHEN len(list_filter(req.args, lambda k: coalesce(json_type(j.a, '$."' || k || '"'), 'NULL') = 'NULL'))
                   > 0 THEN 'missing_arg' END AS error
  FROM j LEFT JOIN req ON req.tool = j.tool)
SELECT * FROM e WHERE error IS NOT NULL
