SELECT * FROM stg_orders WHERE order_date <> DATE '1970-01-01'
