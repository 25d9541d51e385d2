SELECT seq, received_at, filial_id, order_id, person_id, state, total_amount, order_date, delivery_date,
       o.customer.name AS customer_name,
       o.customer.address.region AS customer_address_region,
       o.customer.address.city AS customer_address_city,
       o.customer.terms.priority AS customer_terms_priority,
       o.customer.terms.due_days AS customer_terms_due_days,
       updated_by, note
FROM order_records o
