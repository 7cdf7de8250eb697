SELECT * FROM shop_orders WHERE status IS DISTINCT FROM 'cancelled'
