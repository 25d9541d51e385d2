SELECT gap.response_id, gap.entity, gap.filial_id, gap.date_begin, count(retry.response_id) AS n_retries,
       min(retry.response_id) FILTER (retry.failure IS NULL) AS repaired_by,
       coalesce(arg_min(retry.n_records, retry.response_id) FILTER (retry.failure IS NULL), 0) AS n_records,
       CASE WHEN repaired_by IS NOT NULL THEN 'repaired'
            WHEN n_retries > 0 THEN 'still_failed'
            ELSE 'not_retried' END AS status
FROM scanned_responses gap
LEFT JOIN scanned_responses retry
    ON retry.retry_of = gap.response_id AND retry.entity = gap.entity AND retry.run_mode = 'retry'
WHERE gap.failure IS NOT NULL AND gap.run_mode = 'full'
  AND gap.entity IN (SELECT entity FROM feed_entities WHERE dated)
GROUP BY gap.response_id, gap.entity, gap.filial_id, gap.date_begin
