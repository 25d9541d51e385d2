WITH copies AS (
    SELECT order_id, seq, state, coalesce(state IN ('A', 'a'), false) AS active,
           dense_rank() OVER (PARTITION BY order_id ORDER BY state, total_amount, products) AS version
    FROM order_records WHERE order_id IS NOT NULL
), repeated AS (
    SELECT order_id, count(*) AS n_copies, max(version) AS n_versions, min(seq) AS first_seq, max(seq) AS last_seq
    FROM copies GROUP BY order_id HAVING count(*) > 1
)
SELECT repeated.*, earliest.state AS first_state, latest.state AS last_state,
       CASE WHEN latest.active AND NOT earliest.active THEN 'lost'
            WHEN earliest.active AND NOT latest.active THEN 'not_retired'
            WHEN earliest.version <> latest.version THEN 'stale'
            ELSE 'none' END AS effect
FROM repeated
JOIN copies earliest ON earliest.seq = first_seq
JOIN copies latest ON latest.seq = last_seq
