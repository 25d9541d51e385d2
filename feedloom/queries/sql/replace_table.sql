SELECT seq, cashin_id, order_id, amount, posted, note
FROM cashin_records
QUALIFY row_number() OVER (PARTITION BY cashin_id ORDER BY seq DESC) = 1
