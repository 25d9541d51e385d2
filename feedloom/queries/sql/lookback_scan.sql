WITH dated AS (SELECT seq, order_id, state, date_text(o.order_date) AS parsed FROM order_records o)
SELECT seq, order_id, state, parsed AS order_date, ((parsed::DATE - DATE '2026-05-02') // 30)::INT AS window_no
FROM dated
WHERE parsed::DATE BETWEEN DATE '2026-05-02' AND DATE '2026-06-01'
