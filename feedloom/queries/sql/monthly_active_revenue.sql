WITH deliveries AS (
    SELECT *, record -> '/order_id' AS id, as_string(record -> '/order_date') AS order_date,
           coalesce(as_string(record -> '/state') IN ('A', 'a'), false) AS active
    FROM response_records WHERE entity = 'order' AND run_mode = 'full'
), firsts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY as_number(id), coalesce(as_integer(id), try_cast(as_number(id) AS BIGINT)),
                     CASE WHEN kind_of(id) <> 'number' THEN id END
        ORDER BY response_id, position
    ) = 1
), lines AS (
    SELECT response_id, position, order_date, unnest(objects_in(record -> '/products')) AS line
    FROM firsts WHERE active = (SELECT bool_or(active) FROM firsts)
)
SELECT coalesce(strftime(date_text(order_date), '%Y-%m'), 'unknown') AS order_month,
       count(DISTINCT (response_id, position)) AS n_orders, count(*) AS n_lines,
       coalesce(sum(as_number(line -> '/quantity') * as_number(line -> '/price')), 0) AS revenue
FROM lines
GROUP BY ALL
