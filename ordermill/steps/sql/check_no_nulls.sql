SELECT * FROM ${validate_strict} WHERE check_name = 'No Nulls'
