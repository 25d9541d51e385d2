SELECT seq, order_id, note, to_json(o.customer)::VARCHAR AS customer
FROM order_records o
