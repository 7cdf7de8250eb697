-- Raw customers, with the date that their text spells, if any.
SELECT *,
       CASE WHEN regexp_full_match(registration_date, ' *\d{4}-\d{2}-\d{2} *')
             AND trim(registration_date) >= '0001'
            THEN try_cast(trim(registration_date) AS DATE) END AS registered
FROM raw_customers
