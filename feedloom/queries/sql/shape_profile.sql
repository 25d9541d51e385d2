WITH members AS (
    SELECT entity, unnest(json_keys(record)) AS member_name, unnest(json_extract(record, '$.*')) AS value
    FROM logged_records
), kinds AS (
    SELECT entity, member_name, kind_of(value) AS kind FROM members
)
SELECT entity, member_name,
       count(*) FILTER (kind = 'string') AS n_string, count(*) FILTER (kind = 'number') AS n_number,
       count(*) FILTER (kind = 'boolean') AS n_boolean, count(*) FILTER (kind = 'object') AS n_object,
       count(*) FILTER (kind = 'array') AS n_array,
       CASE WHEN count(kind) = 0 THEN 'all_null'
            WHEN n_array > 0 THEN 'any_array'
            WHEN n_object > 0 THEN 'any_object'
            WHEN n_string = count(kind) THEN 'all_string'
            ELSE 'scalar' END AS shape
FROM kinds
GROUP BY entity, member_name
