SELECT DISTINCT etl_timestamp, total_records_checked FROM ${report_summary}
