WITH sizes (table_name, n_rows, n_columns) AS (
    SELECT 'cashin_records', count(*), (SELECT count(*) FROM (DESCRIBE cashin_records)) FROM cashin_records
    UNION ALL
    SELECT 'return_records', count(*), (SELECT count(*) FROM (DESCRIBE return_records)) FROM return_records
    UNION ALL
    SELECT 'feed_entities', count(*), (SELECT count(*) FROM (DESCRIBE feed_entities)) FROM feed_entities
    UNION ALL
    SELECT 'stock_balance_records', count(*), (SELECT count(*) FROM (DESCRIBE stock_balance_records))
    FROM stock_balance_records
)
SELECT table_schema, table_name,
       if(table_schema = 'public', table_name, table_schema || '_' || table_name) AS target,
       if(n_rows IS NULL, 'failed', 'ok') AS status,
       coalesce(n_rows, 0) AS n_written, coalesce(n_columns, 0)::INT AS n_columns
FROM stored_tables LEFT JOIN sizes USING (table_name)
WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('pg_catalog', 'information_schema')
