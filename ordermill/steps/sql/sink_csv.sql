SELECT * FROM ${product_figures}
