SELECT DISTINCT ON (request_id) request_id, ts, channel, customer_email, text, intent_label FROM support_messages
