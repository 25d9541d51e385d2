SELECT entity, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_responses, count(failure) AS n_failed,
       count(*) FILTER (failure IS NULL AND r.n_records = 0) AS n_empty, sum(r.n_records)::BIGINT AS n_records,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM scanned_responses r
GROUP BY ALL
