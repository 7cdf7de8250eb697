SELECT coalesce(max(start_time), TIMESTAMP '2000-01-01') AS watermark,
       (SELECT count(*) FROM ${scan_incremental}) AS orders_waiting
FROM etl_metadata
WHERE status = 'success'
