SELECT * FROM {{product_pairs}} WHERE shared_orders >= 3
