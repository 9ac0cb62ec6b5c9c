SELECT * FROM payment_data
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY received_at DESC) = 1
