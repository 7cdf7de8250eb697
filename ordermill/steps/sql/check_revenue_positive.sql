SELECT * FROM ${validate_strict} WHERE check_name = 'Revenue > 0'
