WITH sizes AS (
    SELECT entity, count(*) AS n_records FROM logged_records GROUP BY entity
)
SELECT entity, column_name, n_records, n_records - count(kind) AS n_null, n_null / n_records AS null_ratio,
       n_null * 100 >= n_records * 99 AS sparse
FROM logged_cells JOIN sizes USING (entity)
GROUP BY entity, column_name, n_records
