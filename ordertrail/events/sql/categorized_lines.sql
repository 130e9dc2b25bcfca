-- Every order line with its product's category.
SELECT order_items.*, product_category_name AS category
FROM order_items
LEFT JOIN shop_products USING (product_id)
