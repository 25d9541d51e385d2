WITH elements (table_name, seq, position, parent_row_id, value) AS (
    SELECT 'order_tags', seq, (generate_subscripts(tags, 1) - 1)::INT, order_id, unnest(tags)
    FROM order_records
    UNION ALL
    SELECT 'person_phones', seq, (generate_subscripts(phones, 1) - 1)::INT, person_id, unnest(phones)
    FROM person_snapshots
)
SELECT * FROM elements WHERE value IS NOT NULL
