WITH runs (run_mode, first_day) AS (
    VALUES ('full', DATE '2023-01-01'), ('lookback', DATE '2026-06-01' - 30)
), windows AS (
    SELECT run_mode, first_day, unnest(range((DATE '2026-06-01' - first_day) // 30 + 1))::INT AS window_no
    FROM runs
), requests AS (
    SELECT run_mode, entity, window_no, CASE WHEN dated THEN first_day + 30 * window_no END AS begins
    FROM feed_entities JOIN windows ON dated OR window_no = 0
)
SELECT run_mode, unnest((SELECT list(DISTINCT filial_id) FROM feed_responses)) AS filial_id, entity, window_no,
       strftime(begins, '%d.%m.%Y') AS date_begin,
       CASE WHEN begins IS NOT NULL THEN strftime(least(begins + 29, DATE '2026-06-01'), '%d.%m.%Y') END AS date_end
FROM requests
