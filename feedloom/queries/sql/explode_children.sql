WITH lines AS (
    SELECT *, unnest(products) AS line, (generate_subscripts(products, 1) - 1)::INT AS position FROM order_records
)
SELECT seq, position, order_id AS order_row_id,
       line.line_no, line.product_code, line.quantity, line.price, line.ship_date
FROM lines
WHERE line IS NOT NULL
