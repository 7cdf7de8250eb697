SELECT * RENAME (etl_timestamp AS timestamp, total_records_checked AS total_records)
FROM ${report_summary}
