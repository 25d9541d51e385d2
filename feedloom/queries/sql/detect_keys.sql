WITH entities AS (
    SELECT entity, entity || '_id' AS own_id, count(*) AS n_records, json_keys(arg_min(record, seq)) AS members
    FROM logged_records GROUP BY entity
), found AS (
    SELECT entity, list(DISTINCT column_name) AS names FROM logged_cells GROUP BY entity
)
SELECT entity, n_records,
       [k FOR k IN [own_id, 'order_id', 'deal_id', 'id', 'code'] IF list_contains(members, k)][1] AS first_key,
       [k FOR k IN [own_id, 'id'] IF list_contains(names, k)][1] AS last_key,
       [k FOR k IN [own_id, 'id', 'code'] IF list_contains(names, k)][1] AS link_key
FROM entities LEFT JOIN found USING (entity)
