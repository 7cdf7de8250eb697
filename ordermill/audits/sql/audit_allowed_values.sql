WITH allowed (name) AS (VALUES ('completed'), ('shipped'), ('processing'), ('cancelled'))
SELECT order_id, status, name AS suggested_status
FROM raw_orders
LEFT JOIN allowed ON name = lower(trim(status, ' ')) AND regexp_full_match(status, '[ A-Za-z]*')
WHERE status NOT IN (FROM allowed)
