SELECT * FROM order_items WHERE quantity <= 100
