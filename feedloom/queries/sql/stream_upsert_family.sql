WITH stored AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1 AND state IN ('A', 'a')
), lines AS (
    SELECT *, unnest(products) AS line, (generate_subscripts(products, 1) - 1)::INT AS position FROM stored
)
SELECT stored.order_id, coalesce(position, -1) AS position, stored.seq, stored.total_amount,
       line.product_code, line.quantity
FROM stored LEFT JOIN lines ON lines.order_id = stored.order_id AND line IS NOT NULL
