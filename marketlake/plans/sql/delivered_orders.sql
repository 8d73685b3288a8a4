SELECT * FROM delivered_orders
