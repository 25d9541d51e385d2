-- The cells of those records under their dotted names; the kind of a null cell is null.
WITH RECURSIVE members (seq, column_name, value) AS (
    SELECT seq, unnest(json_keys(record)), unnest(json_extract(record, '$.*')) FROM logged_records
    UNION ALL
    SELECT seq, column_name || '.' || unnest(json_keys(value)), unnest(json_extract(value, '$.*')) FROM members
)
SELECT seq, entity, received_at, column_name, value, kind_of(value) AS kind, as_string(value) AS text
FROM members JOIN logged_records USING (seq)
WHERE kind IS DISTINCT FROM 'object'
