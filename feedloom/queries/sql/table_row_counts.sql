WITH sizes (table_name, n_rows) AS (
    SELECT 'cashin_records', count(*) FROM cashin_records
    UNION ALL SELECT 'return_records', count(*) FROM return_records
    UNION ALL SELECT 'feed_entities', count(*) FROM feed_entities
    UNION ALL SELECT 'stock_balance_records', count(*) FROM stock_balance_records
)
SELECT table_schema, table_name, (row_number() OVER (ORDER BY table_schema, table_name) - 1)::INT AS list_no,
       n_rows, n_rows > 1048576 AS over_limit
FROM stored_tables LEFT JOIN sizes USING (table_name)
WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('pg_catalog', 'information_schema')
