WITH stored AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL AND received_at < DATE '2026-05-02'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1 AND state IN ('A', 'a')
), batch AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL AND received_at >= DATE '2026-05-02'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
), merged AS (
    SELECT *, 'kept' AS origin FROM stored WHERE order_id NOT IN (SELECT order_id FROM batch)
    UNION ALL
    SELECT *, if(order_id IN (SELECT order_id FROM stored), 'updated', 'inserted')
    FROM batch WHERE state IN ('A', 'a')
)
SELECT order_id, seq, total_amount, origin, coalesce(list_count(products), 0) AS n_products
FROM merged
