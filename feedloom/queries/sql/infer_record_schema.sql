WITH RECURSIVE nodes (entity, path, value) AS (
    SELECT entity, unnest(json_keys(record)), unnest(json_extract(record, '$.*')) FROM logged_records
    UNION ALL
    SELECT entity, path || coalesce('.' || unnest(json_keys(value)), '[]'),
           unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
    FROM nodes
), kinds AS (
    SELECT entity, path, kind_of(value) AS kind, as_integer(value) AS whole FROM nodes
)
SELECT entity, path,
       CASE WHEN count(kind) = 0 THEN 'null'
            WHEN count(whole) = count(kind) THEN 'bigint'
            WHEN count(DISTINCT kind) = 1 THEN replace(min(kind), 'number', 'double')
            WHEN bool_or(kind IN ('object', 'array')) THEN 'mixed'
            ELSE 'string' END AS inferred_type,
       count(kind) AS n_values
FROM kinds
GROUP BY entity, path
