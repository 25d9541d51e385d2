WITH sales AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1 AND state IN ('A', 'a')
), returns AS (
    SELECT * FROM return_records WHERE return_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY seq) = 1 AND state IN ('A', 'a')
), lines (sold, day, line) AS (
    SELECT true, date_text(order_date),
           unnest([{code: p.product_code, quantity: p.quantity, price: p.price} FOR p IN products])
    FROM sales
    UNION ALL
    SELECT false, date_text(return_date),
           unnest([{code: p.product_code, quantity: p.quantity, price: p.price} FOR p IN products])
    FROM returns
)
SELECT line.code AS product_code, coalesce(strftime(day, '%Y-%m'), 'unknown') AS activity_month,
       coalesce(sum(line.quantity) FILTER (sold), 0) AS sold_quantity,
       coalesce(sum(line.quantity) FILTER (NOT sold), 0) AS returned_quantity,
       coalesce(sum(line.quantity * line.price) FILTER (sold), 0) AS sold_amount,
       coalesce(sum(line.quantity * line.price) FILTER (NOT sold), 0) AS returned_amount
FROM lines
WHERE line.code IS NOT NULL
GROUP BY ALL
