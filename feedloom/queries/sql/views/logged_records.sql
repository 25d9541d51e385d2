-- The payloads of the log that are JSON objects.
WITH parsed AS (
    SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS record FROM feed_records
)
SELECT * FROM parsed WHERE json_type(record) = 'OBJECT'
