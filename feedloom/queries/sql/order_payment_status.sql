WITH booked AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1 AND state IN ('A', 'a')
), payments AS (
    SELECT * FROM cashin_records WHERE cashin_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cashin_id ORDER BY seq) = 1 AND state IN ('A', 'a')
), totals AS (
    SELECT order_id, booked.person_id, round(total_amount * 100)::BIGINT AS total_cents,
           count(amount) AS n_payments, coalesce(sum(round(amount * 100)::BIGINT), 0)::BIGINT AS paid_cents
    FROM booked LEFT JOIN payments USING (order_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN total_cents IS NULL THEN 'unknown'
               WHEN paid_cents = total_cents THEN 'paid'
               WHEN paid_cents > total_cents THEN 'overpaid'
               WHEN paid_cents <= 0 THEN 'unpaid'
               ELSE 'partly_paid' END AS status
FROM totals
