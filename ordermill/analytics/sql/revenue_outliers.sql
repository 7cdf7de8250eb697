SELECT customer_id, total_revenue, avg(revenue) OVER () AS mean_revenue,
       stddev_samp(total_revenue) OVER () AS stddev_revenue,
       mean_revenue + 3 * stddev_revenue AS threshold,
       (total_revenue - mean_revenue) / stddev_revenue AS z_score
FROM ${buyer_figures}
QUALIFY is_outlier
