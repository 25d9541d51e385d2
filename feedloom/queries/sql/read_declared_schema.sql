WITH typed AS (
    SELECT seq, record,
           as_integer(record -> '/cashin_id') AS cashin_id,
           as_integer(record -> '/person_id') AS person_id,
           as_number(record -> '/amount') AS amount,
           as_string(record -> '/Payment Type') AS payment_type,
           CASE WHEN kind_of(record -> '/posted') = 'boolean' THEN (record -> '/posted')::BOOLEAN END AS posted,
           concat_ws(',',
               CASE WHEN cashin_id IS NULL THEN 'cashin_id' END,
               CASE WHEN person_id IS NULL AND kind_of(record -> '/person_id') IS NOT NULL THEN 'person_id' END,
               CASE WHEN kind_of(record -> '/amount') <> 'number' THEN 'amount' END,
               CASE WHEN kind_of(record -> '/Payment Type') <> 'string' THEN 'Payment Type' END,
               CASE WHEN kind_of(record -> '/posted') <> 'boolean' THEN 'posted' END) AS bad
    FROM feed_records LEFT JOIN logged_records USING (seq, entity)
    WHERE entity = 'cashin'
)
SELECT seq, CASE WHEN record IS NULL THEN 'not_a_record' WHEN bad = '' THEN 'ok' ELSE 'invalid' END AS verdict,
       CASE WHEN verdict = 'invalid' THEN bad END AS bad_members, cashin_id, person_id, amount, payment_type, posted
FROM typed
