WITH parsed AS (
    SELECT *, date_text(text) AS moment FROM logged_cells
), counted AS (
    SELECT entity, column_name, contains(lower(column_name), 'date') AS is_named,
           count(text) AS n_strings, count(kind) - count(text) AS n_other, count(moment) AS n_dates,
           count(*) FILTER (contains(text, '.') AND day(moment) <= 12 AND day(moment) <> month(moment)) AS n_ambiguous
    FROM parsed GROUP BY entity, column_name
)
SELECT * EXCLUDE (is_named),
       CASE WHEN NOT (is_named AND n_strings > 0 AND n_other = 0) THEN if(n_dates > 0, 'missed', 'ignored')
            WHEN n_dates = n_strings THEN 'clean'
            WHEN n_dates = 0 THEN 'wiped'
            ELSE 'lossy' END AS verdict
FROM counted
WHERE is_named OR n_dates > 0
