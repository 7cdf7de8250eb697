SELECT * REPLACE ('2025-01-01T06:00:00.000000' AS etl_timestamp) FROM ${quality_report_summary}
