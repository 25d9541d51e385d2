WITH booked AS (
    SELECT * FROM order_records WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1 AND state IN ('A', 'a')
), order_days AS (
    SELECT person_id, date_text(order_date)::DATE AS day FROM booked
), visits AS (
    SELECT agent_code, person_id, date_text(visit_date)::DATE AS day
    FROM (SELECT DISTINCT person_id, visit_date, agent_code, steps FROM visit_records)
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM order_days o WHERE o.person_id = v.person_id AND o.day BETWEEN v.day AND v.day + 3
    ) AS converted
    FROM visits v WHERE agent_code IS NOT NULL AND day IS NOT NULL
)
SELECT agent_code, strftime(day, '%Y-%m') AS visit_month, count(*) AS n_visits,
       count(DISTINCT person_id) AS n_persons, count(*) FILTER (converted) AS n_converted
FROM judged
GROUP BY ALL
