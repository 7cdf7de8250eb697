SELECT * EXCLUDE (etl_timestamp) FROM ${report_summary}
