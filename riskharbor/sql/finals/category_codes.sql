SELECT product_category, category_encoded FROM cat_stats
