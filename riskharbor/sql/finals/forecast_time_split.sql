SELECT product_category, week_end,
  CASE WHEN row_number() OVER (PARTITION BY product_category ORDER BY week_end) <= floor(count(*) OVER (PARTITION BY product_category) * 0.8) THEN 'train' ELSE 'validation' END AS split
FROM (SELECT product_category, week_end, total_demand, lag_1, lag_2, lag_4, lag_52, rolling_mean_4, rolling_std_4, rolling_mean_12,
  lag_1 - lag_4 AS trend_4w, month(week_end) AS month, quarter(week_end) AS quarter, weekofyear(week_end) AS week_of_year,
  (quarter(week_end) = 4)::INTEGER AS is_q4, (day(week_end) >= 25)::INTEGER AS is_month_end
FROM (
  SELECT *,
    lag(total_demand::DOUBLE, 1) OVER w AS lag_1, lag(total_demand::DOUBLE, 2) OVER w AS lag_2,
    lag(total_demand::DOUBLE, 4) OVER w AS lag_4, lag(total_demand::DOUBLE, 52) OVER w AS lag_52,
    CASE WHEN count(*) OVER w4 = 4 THEN avg(total_demand::DOUBLE) OVER w4 END AS rolling_mean_4,
    CASE WHEN count(*) OVER w4 = 4 THEN stddev_samp(total_demand::DOUBLE) OVER w4 END AS rolling_std_4,
    CASE WHEN count(*) OVER w12 = 12 THEN avg(total_demand::DOUBLE) OVER w12 END AS rolling_mean_12,
    count(*) OVER (PARTITION BY product_category) AS n
  FROM (SELECT product_category, signal_date + (6 - (isodow(signal_date) - 1))::INTEGER AS week_end, sum(demand_quantity)::BIGINT AS total_demand
FROM demand_signals WHERE signal_date IS NOT NULL
GROUP BY 1, 2 HAVING sum(demand_quantity) > 0) d
  WINDOW w AS (PARTITION BY product_category ORDER BY week_end),
         w4 AS (PARTITION BY product_category ORDER BY week_end ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w12 AS (PARTITION BY product_category ORDER BY week_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
) x
WHERE n >= 60 AND lag_52 IS NOT NULL AND rolling_mean_12 IS NOT NULL AND rolling_std_4 IS NOT NULL) f
