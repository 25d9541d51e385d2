-- Every response with its failure, if any, and the elements of its record array.
WITH judged AS (
    SELECT *,
           CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
                WHEN status >= 400 THEN 'http_error'
                WHEN json_valid(body) IS NOT true THEN 'bad_json' END AS failure,
           (CASE WHEN failure IS NULL THEN body END)::JSON AS document
    FROM feed_responses
), members AS (
    SELECT response_id, entity, json_keys(document) AS names, unnest(names) AS name,
           unnest(json_extract(document, '$.*')) AS value
    FROM judged
), envelopes AS (
    SELECT response_id, name, value FROM members WHERE json_type(value) = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY response_id
        ORDER BY list_position([entity, 'data', 'rows', 'result', 'items', 'list'] || names, name)
    ) = 1
), located AS (
    SELECT judged.* EXCLUDE (document), name AS found_under, coalesce(value, document) AS record_array
    FROM judged LEFT JOIN envelopes USING (response_id)
)
SELECT *, json_extract(record_array, '$[*]') AS elements, len(objects_in(record_array)) AS n_records
FROM located
