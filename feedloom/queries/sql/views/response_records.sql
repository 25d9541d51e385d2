-- The records of all good responses.
WITH unpacked AS (
    SELECT response_id, run_mode, entity, date_begin,
           (generate_subscripts(elements, 1) - 1)::INT AS position, unnest(elements) AS record
    FROM scanned_responses
)
SELECT * FROM unpacked WHERE json_type(record) = 'OBJECT'
