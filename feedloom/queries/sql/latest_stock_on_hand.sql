WITH counts AS (
    SELECT DISTINCT * EXCLUDE (seq, received_at), date_text(balance_date)::DATE AS balance_day
    FROM stock_balance_records WHERE warehouse_code IS NOT NULL AND product_code IS NOT NULL
), latest AS (
    SELECT * FROM counts
    QUALIFY balance_day = max(balance_day) OVER (PARTITION BY filial_id, warehouse_code, product_code)
)
SELECT filial_id, warehouse_code, product_code, balance_day, count(*) AS n_counts,
       coalesce(sum(latest.quantity), 0) AS quantity, coalesce(sum(latest.quantity * input_price), 0) AS stock_value
FROM latest
GROUP BY ALL
