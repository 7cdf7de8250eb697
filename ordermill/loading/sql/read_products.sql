-- Raw products, with the price that their text spells, if any.
SELECT *,
       CASE WHEN regexp_full_match(unit_price, ' *[+-]?\d+(\.\d+)? *')
            THEN try_cast(round(try_cast(trim(unit_price) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
       END AS price
FROM raw_products
