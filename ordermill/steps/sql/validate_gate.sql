SELECT *, bool_and(passed) OVER () AS published
FROM ${validate_strict}
WHERE check_name <> 'Orders > 0'
