WITH windows AS (
    SELECT entity, unnest(range(42))::INT AS window_no FROM feed_entities WHERE dated
), requests AS (
    SELECT *, 'full' AS run_mode, DATE '2023-01-01' + 30 * window_no AS date_begin,
           least(date_begin + 29, DATE '2026-06-01') AS date_end
    FROM windows
), counted AS (
    SELECT entity, window_no, date_begin, date_end, count(response_id) AS n_responses, count(failure) AS n_failed,
           coalesce(sum(r.n_records), 0)::BIGINT AS n_records
    FROM requests LEFT JOIN scanned_responses r USING (entity, run_mode, date_begin, date_end)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_responses = 0 THEN 'missing'
               WHEN n_failed = n_responses THEN 'failed'
               WHEN n_failed > 0 THEN 'incomplete'
               WHEN n_records = 0 THEN 'empty'
               ELSE 'ok' END AS status
FROM counted
