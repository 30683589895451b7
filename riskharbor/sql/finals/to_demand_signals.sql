SELECT line_no, product_category, region, demand_quantity, scheduled_date AS signal_date FROM ship_lines
