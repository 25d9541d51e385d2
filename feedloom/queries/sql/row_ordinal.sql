SELECT seq, order_id, row_number() OVER (ORDER BY seq) - 1 AS row_uid
FROM order_records
