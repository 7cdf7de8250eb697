SELECT * FROM ${flagged_totals}
