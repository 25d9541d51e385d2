WITH firsts AS (
    SELECT filial_id, floor((date_text(order_date)::DATE - DATE '2023-01-01') / 30)::INT AS window_no
    FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
), counts AS (
    SELECT filial_id, window_no, count(*) AS n FROM firsts WHERE window_no BETWEEN 0 AND 40 GROUP BY ALL
), windows AS (
    SELECT filial_id, unnest(range(41))::INT AS window_no FROM (SELECT DISTINCT filial_id FROM counts)
), fitted AS (
    SELECT filial_id, window_no, coalesce(n, 0) AS n_orders,
           greatest(1, regr_intercept(n_orders, window_no) OVER branch
                       + regr_slope(n_orders, window_no) OVER branch * window_no) AS expected
    FROM windows LEFT JOIN counts USING (filial_id, window_no)
    WINDOW branch AS (PARTITION BY filial_id)
)
SELECT *, n_orders < expected - 2 * sqrt(expected) AS is_short FROM fitted
