WITH payments AS (
    SELECT *, greatest(floor((date_text(cashin_date)::DATE - DATE '2023-01-01') / 30), -1)::INT AS window_no
    FROM cashin_records WHERE cashin_id IS NOT NULL
), stored AS (
    SELECT * FROM payments WHERE received_at < DATE '2026-05-02'
    QUALIFY row_number() OVER (PARTITION BY cashin_id ORDER BY seq DESC) = 1
), batch AS (
    SELECT * FROM payments WHERE received_at >= DATE '2026-05-02'
    QUALIFY row_number() OVER (PARTITION BY cashin_id ORDER BY seq DESC) = 1
), fates AS (
    SELECT window_no, amount, if(cashin_id IN (SELECT cashin_id FROM batch), 'removed', 'kept') AS fate FROM stored
    UNION ALL
    SELECT window_no, amount, 'added' FROM batch
)
SELECT window_no,
       count(*) FILTER (fate <> 'added') AS n_before,
       count(*) FILTER (fate = 'removed') AS n_removed,
       count(*) FILTER (fate = 'added') AS n_added,
       count(*) FILTER (fate <> 'removed') AS n_after,
       coalesce(sum(amount) FILTER (fate <> 'removed'), 0) AS amount,
       bool_or(fate <> 'kept') AS rewritten
FROM fates
GROUP BY window_no
