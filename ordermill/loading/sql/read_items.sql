-- Raw order items, with the quantity that their text spells, if any.
SELECT *,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *')
            THEN try_cast(trim(quantity) AS INTEGER) END AS units
FROM raw_order_items
