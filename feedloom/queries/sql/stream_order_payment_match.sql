SELECT o.seq AS order_seq, p.seq AS cashin_seq, order_id, cashin_id, amount,
       (epoch_us(p.received_at) - epoch_us(o.received_at)) // 1000000 AS wait_seconds
FROM order_records o JOIN (SELECT DISTINCT * FROM cashin_records) p USING (order_id)
WHERE o.state IN ('A', 'a') AND p.state IN ('A', 'a')
  AND p.received_at BETWEEN o.received_at AND o.received_at + INTERVAL 720 HOURS
