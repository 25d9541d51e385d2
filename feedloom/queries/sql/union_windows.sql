SELECT row_number() OVER (ORDER BY response_id, position) - 1 AS row_no, response_id, date_begin,
       as_integer(record -> '/order_id') AS order_id,
       as_number(record -> '/Total Amount') AS total_amount,
       as_string(record -> '/legacy_no') AS legacy_no,
       as_string(record -> '/delivery-zone') AS delivery_zone,
       as_string(record -> '/promo_code') AS promo_code
FROM response_records
WHERE entity = 'order' AND run_mode = 'full'
