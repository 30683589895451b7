SELECT DISTINCT product_category FROM (SELECT r.product_category, r.forecast_date, round_even(r.predicted_qty, 0) AS predicted_qty,
  round_even(greatest(0, r.predicted_qty - 1.96 * e.residual_std), 0) AS lower_bound,
  round_even(r.predicted_qty + 1.96 * e.residual_std, 0) AS upper_bound
FROM (SELECT product_category, (last_week + (7 * step)::INTEGER)::DATE AS forecast_date, step::INTEGER AS step,
  CASE step WHEN 1 THEN p1 WHEN 2 THEN p2 WHEN 3 THEN p3 WHEN 4 THEN p4 ELSE p5 END AS predicted_qty
FROM (
  SELECT *, greatest(0, (((p1 + p2) + p3) + p4) / 4) AS p5 FROM (
    SELECT *, greatest(0, (((d + p1) + p2) + p3) / 4) AS p4 FROM (
      SELECT *, greatest(0, (((c + d) + p1) + p2) / 4) AS p3 FROM (
        SELECT *, greatest(0, (((b + c) + d) + p1) / 4) AS p2 FROM (
          SELECT *, greatest(0, (((a + b) + c) + d) / 4) AS p1 FROM (
            SELECT product_category, max(week_end) AS last_week,
              max(CASE WHEN k = 4 THEN total_demand END)::DOUBLE AS a, max(CASE WHEN k = 3 THEN total_demand END)::DOUBLE AS b,
              max(CASE WHEN k = 2 THEN total_demand END)::DOUBLE AS c, max(CASE WHEN k = 1 THEN total_demand END)::DOUBLE AS d
            FROM (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY week_end DESC) AS k FROM (SELECT product_category, week_end, total_demand, lag_1, lag_2, lag_4, lag_52, rolling_mean_4, rolling_std_4, rolling_mean_12,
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
WHERE n >= 60 AND lag_52 IS NOT NULL AND rolling_mean_12 IS NOT NULL AND rolling_std_4 IS NOT NULL) f) t
            GROUP BY product_category
          ) s1) s2) s3) s4) s5
) q CROSS JOIN range(1, 6) r(step)) r JOIN (SELECT product_category, count(*) AS n_validation, avg(abs(total_demand - rolling_mean_4)) AS mae,
  sqrt(avg((total_demand - rolling_mean_4) * (total_demand - rolling_mean_4))) AS rmse, stddev_pop(total_demand - rolling_mean_4) AS residual_std
FROM (SELECT f.*, s.split FROM (SELECT product_category, week_end, total_demand, lag_1, lag_2, lag_4, lag_52, rolling_mean_4, rolling_std_4, rolling_mean_12,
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
WHERE n >= 60 AND lag_52 IS NOT NULL AND rolling_mean_12 IS NOT NULL AND rolling_std_4 IS NOT NULL) f JOIN (SELECT product_category, week_end,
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
WHERE n >= 60 AND lag_52 IS NOT NULL AND rolling_mean_12 IS NOT NULL AND rolling_std_4 IS NOT NULL) f) s USING (product_category, week_end)) v
WHERE split = 'validation' GROUP BY product_category) e ON r.product_category = e.product_category) i ORDER BY product_category
