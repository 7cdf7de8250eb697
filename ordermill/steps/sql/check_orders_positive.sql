SELECT * FROM ${validate_strict} WHERE check_name = 'Orders > 0'
