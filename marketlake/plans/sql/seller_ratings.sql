SELECT * FROM seller_ratings
