WITH lags AS (
    SELECT filial_id, (received_at::DATE - date_text(order_date)::DATE)::INT AS days FROM order_records
)
SELECT filial_id, count(*) AS n_rows, count(*) - count(days) AS n_undated,
       count(*) FILTER (days < 0) AS n_ahead, count(*) FILTER (days > 30) AS n_missed,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_lag,
       list(days ORDER BY days NULLS LAST)[(count(days) * 99 + 99) // 100] AS p99_lag,
       max(days) AS max_lag
FROM lags
GROUP BY filial_id
