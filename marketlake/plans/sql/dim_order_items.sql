SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value,
       item_total_value
FROM clean_order_items
