SELECT destination_country, count(*) AS shipments, count(*) FILTER (WHERE delay_days > 0) AS delayed, avg(delay_days) AS mean_delay,
  round_even(100.0 * count(*) FILTER (WHERE delay_days > 0) / count(*) * 100, 0) / 100 AS late_pct
FROM shipments GROUP BY destination_country HAVING count(*) >= 100
