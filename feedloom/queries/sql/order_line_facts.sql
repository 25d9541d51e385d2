WITH booked AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1 AND state IN ('A', 'a')
), elements AS (
    SELECT *, unnest(products) AS line, (generate_subscripts(products, 1) - 1)::INT AS position FROM booked
), lines AS (
    SELECT order_id, position, person_id, date_text(order_date)::DATE AS order_day,
           line.product_code, line.quantity * line.price AS amount
    FROM elements WHERE line IS NOT NULL
), goods AS (
    SELECT * FROM product_records
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY seq DESC) = 1
), price_list AS (
    SELECT code, position, date_text(entry.begin_date)::DATE AS begin_day, entry.price
    FROM (SELECT code, unnest(prices) AS entry, generate_subscripts(prices, 1) AS position FROM goods)
)
SELECT lines.*,
       (SELECT group_name FROM goods WHERE code = product_code) AS group_name,
       (SELECT price FROM price_list p WHERE code = product_code AND begin_day <= order_day
        ORDER BY begin_day DESC, p.position DESC LIMIT 1) AS list_price,
       (SELECT s.address.region FROM person_snapshots s
        WHERE s.person_id = lines.person_id AND snapshot_date <= order_day
        ORDER BY snapshot_date DESC, seq DESC LIMIT 1) AS region
FROM lines
