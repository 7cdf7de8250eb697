SELECT row_number() OVER (ORDER BY customer_id) AS record_no, *
FROM ${flagged_totals}
