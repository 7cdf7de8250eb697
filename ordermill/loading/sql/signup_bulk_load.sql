WITH matched AS (
    SELECT line_id, '("(?:[^"]|"")*"|[^",\r\n]*)' AS field,
           unnest(regexp_extract(
               line, '^' || concat_ws(',', field, field, field, field) || '$',
               ['customer_name', 'email', 'city', 'registration_date']
           ))
    FROM signup_lines
),
raw_customers AS (
    SELECT line_id,
           nullif(replace(regexp_replace(COLUMNS(* EXCLUDE (line_id, field)), '^"|"$', '', 'g'),
                          '""', '"'), '')
    FROM matched
),
accepted AS (
    SELECT *
    FROM ${read_customers}
    WHERE length(customer_name) <= 100 AND length(email) <= 150
      AND coalesce(length(city), 0) <= 50 AND registered IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY email)
)
SELECT row_number() OVER (ORDER BY line_id) AS customer_id, customer_name, email, city,
       registered AS registration_date, line_id
FROM accepted
