WITH booked AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1 AND state IN ('A', 'a')
), summed AS (
    SELECT order_id, total_amount, [p.quantity * p.price FOR p IN products] AS amounts,
           coalesce(list_sum(amounts), 0) AS line_total, coalesce(list_count(products), 0) AS n_lines
    FROM booked
)
SELECT order_id,
       CASE WHEN total_amount IS NULL THEN 'no_total'
            WHEN n_lines = 0 THEN 'no_lines'
            WHEN list_count(amounts) < n_lines THEN 'unpriced_line'
            WHEN abs(total_amount - line_total) > 0.01 THEN 'mismatch' END AS problem,
       total_amount, line_total, n_lines
FROM summed
WHERE problem IS NOT NULL
