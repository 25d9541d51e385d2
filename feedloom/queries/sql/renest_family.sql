WITH latest AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1
)
SELECT order_id, state, total_amount,
       [
           {
               line_no: p.line_no, product_code: p.product_code, quantity: p.quantity, price: p.price,
               ship_date: p.ship_date, charges: [c FOR c IN coalesce(p.charges, []) IF c IS NOT NULL]
           }
           FOR p IN coalesce(latest.products, []) IF p IS NOT NULL
       ] AS products
FROM latest
