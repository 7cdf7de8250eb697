SELECT DISTINCT item_id, order_id, product_id, items.quantity AS raw_quantity, units AS quantity,
       CASE WHEN item_id IS NULL OR order_id IS NULL OR product_id IS NULL
              OR items.quantity IS NULL THEN 'missing'
            WHEN units IS NULL THEN 'type'
            WHEN units <= 0 THEN 'not_positive'
            WHEN NOT EXISTS (FROM raw_orders WHERE order_id = items.order_id)
              OR NOT EXISTS (FROM raw_products WHERE product_id = items.product_id) THEN 'orphan'
            WHEN units > 100 THEN 'over_cap'
            ELSE 'accepted' END AS outcome
FROM ${read_items} AS items
