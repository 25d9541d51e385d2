WITH months AS (
    SELECT DISTINCT entity, date_trunc('month', received_at)::DATE AS this_month FROM logged_records
), steps AS (
    SELECT *, lag(this_month) OVER (PARTITION BY entity ORDER BY this_month) AS month_before FROM months
), monthly AS (
    SELECT entity, date_trunc('month', received_at)::DATE AS seen_in, column_name,
           string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM logged_cells GROUP BY ALL
)
SELECT entity, this_month AS drift_month, column_name,
       max(kinds) FILTER (seen_in = month_before) AS old_kinds, max(kinds) FILTER (seen_in = this_month) AS new_kinds,
       CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END AS change_type
FROM steps JOIN monthly USING (entity)
WHERE month_before IS NOT NULL AND seen_in IN (month_before, this_month)
GROUP BY entity, this_month, column_name
HAVING old_kinds IS DISTINCT FROM new_kinds
