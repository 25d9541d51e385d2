WITH uses (link, value, resolves) AS (
    SELECT 'order_person', person_id::VARCHAR, person_id IN (SELECT person_id FROM person_snapshots)
    FROM order_records
    UNION ALL
    SELECT 'visit_person', person_id::VARCHAR, person_id IN (SELECT person_id FROM person_snapshots)
    FROM visit_records
    UNION ALL
    SELECT 'return_order', order_id::VARCHAR, order_id IN (SELECT order_id FROM order_records) FROM return_records
    UNION ALL
    SELECT 'cashin_order', order_id::VARCHAR, order_id IN (SELECT order_id FROM order_records) FROM cashin_records
    UNION ALL
    SELECT 'line_product', line.product_code, line.product_code IN (SELECT code FROM product_records)
    FROM (SELECT unnest(products) AS line FROM order_records) WHERE line IS NOT NULL
), links (link) AS (
    VALUES ('order_person'), ('visit_person'), ('return_order'), ('cashin_order'), ('line_product')
)
SELECT links.link, count(uses.link) AS n_rows, count(uses.link) - count(value) AS n_null,
       count(value) FILTER (resolves IS NOT true) AS n_orphans,
       count(DISTINCT value) FILTER (resolves IS NOT true) AS n_orphan_values
FROM links LEFT JOIN uses ON uses.link = links.link
GROUP BY links.link
