WITH states AS (SELECT seq, entity, as_string(record -> '/state') AS state FROM logged_records)
SELECT seq, entity, coalesce(bool_or(state IN ('A', 'a')) OVER (PARTITION BY entity), false) AS filter_on, state
FROM states
QUALIFY NOT filter_on OR state IN ('A', 'a')
