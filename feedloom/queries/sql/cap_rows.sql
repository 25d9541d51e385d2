WITH lines AS (
    SELECT *, unnest(products) AS line, (generate_subscripts(products, 1) - 1)::INT AS position FROM order_records
)
SELECT seq, position, order_id, line.product_code, line.quantity,
       count(*) OVER () AS n_total, count(*) OVER () > 1048576 AS truncated
FROM lines
WHERE line IS NOT NULL
ORDER BY seq, position
LIMIT 1048576
