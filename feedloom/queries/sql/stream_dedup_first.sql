SELECT seq, cashin_id, order_id, state, amount, received_at, count(*) OVER (PARTITION BY cashin_id) AS n_deliveries
FROM cashin_records
QUALIFY row_number() OVER (PARTITION BY cashin_id ORDER BY seq) = 1
