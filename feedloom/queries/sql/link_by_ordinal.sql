WITH visits AS (
    SELECT steps, row_number() OVER (ORDER BY seq) - 1 AS visit_row_id FROM visit_records
), elements AS (
    SELECT visit_row_id, unnest(steps) AS step, generate_subscripts(steps, 1) AS position FROM visits
)
SELECT row_number() OVER (ORDER BY visit_row_id, position) - 1 AS step_uid, visit_row_id,
       step.kind, step.duration, coalesce(list_count(step.answers), 0)::INT AS n_answers
FROM elements
WHERE step IS NOT NULL
