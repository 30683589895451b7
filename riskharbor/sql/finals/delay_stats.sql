SELECT count(*) AS n, avg(delay_days) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(delay_days) END AS std,
  min(delay_days) AS min, quantile_cont(delay_days::DOUBLE, 0.25) AS q25, quantile_cont(delay_days::DOUBLE, 0.5) AS median,
  quantile_cont(delay_days::DOUBLE, 0.75) AS q75, max(delay_days) AS max,
  count(*) FILTER (WHERE delay_days > 0) AS delayed, count(*) FILTER (WHERE delay_days <= 0) AS not_delayed,
  avg(delay_days) FILTER (WHERE delay_days > 0) AS mean_positive_delay
FROM shipments WHERE delay_days IS NOT NULL
