WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM {{product_pairs}}
    WHERE shared_orders >= 2 AND 50 * shared_orders >= greatest(orders_a, orders_b)
),
reachable (product_id, member) AS (
    SELECT product_id, product_id
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    UNION
    SELECT reachable.product_id, partner FROM reachable JOIN links ON links.product_id = member
)
SELECT
    product_id,
    min(member) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.product_id = reachable.product_id) AS link_count
FROM reachable
GROUP BY product_id
