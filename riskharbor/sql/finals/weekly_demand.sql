SELECT product_category, signal_date + (6 - (isodow(signal_date) - 1))::INTEGER AS week_end, sum(demand_quantity)::BIGINT AS total_demand
FROM demand_signals WHERE signal_date IS NOT NULL
GROUP BY 1, 2 HAVING sum(demand_quantity) > 0
