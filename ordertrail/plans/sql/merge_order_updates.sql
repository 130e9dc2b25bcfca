WITH newest AS (
    SELECT * EXCLUDE (file_name, delivery_no)
    FROM {{order_records}}
    QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY order_id)
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM shop_orders)
SELECT *, if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM shop_orders ANTI JOIN changed USING (order_id)
