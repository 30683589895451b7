SELECT product_category, count(*) AS shipments, count(*) FILTER (WHERE delay_days > 0) AS delayed, avg(delay_days) AS mean_delay,
  round_even(100.0 * count(*) FILTER (WHERE delay_days > 0) / count(*) * 100, 0) / 100 AS late_pct, avg(quantity) AS mean_quantity
FROM shipments GROUP BY product_category
ORDER BY late_pct DESC, product_category LIMIT 15
