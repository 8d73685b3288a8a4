SELECT * FROM cancelled_orders
