SELECT count(*) AS customers, avg(revenue) AS mean_revenue, stddev_samp(revenue) AS stddev_revenue
FROM ${buyer_figures}
