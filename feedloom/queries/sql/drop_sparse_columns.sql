WITH sizes AS (
    SELECT entity, count(*) AS n_records FROM logged_records GROUP BY entity
), filled AS (
    SELECT seq, column_name, count(*) OVER (PARTITION BY entity, column_name) * 100 > n_records AS stays
    FROM logged_cells JOIN sizes USING (entity) WHERE kind IS NOT NULL
)
SELECT seq, entity,
       coalesce(list(column_name ORDER BY column_name) FILTER (stays), []) AS kept_columns,
       coalesce(list(column_name ORDER BY column_name) FILTER (NOT stays), []) AS lost_columns
FROM logged_records LEFT JOIN filled USING (seq)
GROUP BY seq, entity
