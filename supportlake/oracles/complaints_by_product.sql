WITH m AS (SELECT DISTINCT ON (request_id) request_id, text FROM support_messages WHERE text IS NOT NULL),
c AS (
  SELECT *, contains(lower(text), 'talk to a human') AS urgent FROM m
  WHERE len(list_filter(['human', 'manager', 'a person', 'escalate', 'worst', 'इंसान', 'frustrated', 'nobody replies', 'damaged', 'बुरा'],
                        lambda cue: contains(lower(text), cue))) > 0),
named AS (
  SELECT order_id, bool_or(urgent) AS urgent FROM (
    SELECT urgent, 'ORD-' || unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{Nd}])(?i:ord)(?:-| )([0-9]+)', 1)) AS order_id FROM c)
  GROUP BY order_id),
sold AS (SELECT DISTINCT product_id, order_id FROM shop_orders WHERE product_id IS NOT NULL)
SELECT product_id, count(*) AS orders, count(urgent) AS complained, count(*) FILTER (WHERE urgent) AS urgent,
       count(urgent) / count(*) AS complaint_rate
FROM sold LEFT JOIN named USING (order_id) GROUP BY product_id HAVING count(urgent) > 0
