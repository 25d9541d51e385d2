WITH elements AS (
    SELECT order_id, unnest(products) AS line FROM order_records
), lines AS (
    SELECT order_id, list_count(line.charges) AS n_charges FROM elements WHERE line IS NOT NULL
), family (table_name, n_rows, link_column, n_parents, n_unlinked) AS (
    SELECT 'orders', count(*), NULL, 0, 0 FROM order_records
    UNION ALL
    SELECT 'order_products', count(*), 'order_row_id', count(DISTINCT order_id), count(*) - count(order_id)
    FROM lines
    UNION ALL
    SELECT 'order_products_charges', sum(n_charges)::BIGINT, 'order_products_row_id', count(*), 0
    FROM lines WHERE n_charges > 0
)
SELECT * FROM family WHERE n_rows > 0
