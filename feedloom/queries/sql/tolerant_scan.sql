SELECT response_id, entity, date_begin, coalesce(failure, if(n_records = 0, 'empty', 'ok')) AS outcome, n_records
FROM scanned_responses
