SELECT origin_country, shipments, delayed, mean_delay, late_pct, mean_country_late_pct FROM (
  SELECT *, round_even(exact_pct * 100, 0) / 100 AS late_pct, avg(exact_pct) OVER () AS mean_country_late_pct FROM (
    SELECT origin_country, count(*) AS shipments, count(*) FILTER (WHERE delay_days > 0) AS delayed, avg(delay_days) AS mean_delay,
      100.0 * count(*) FILTER (WHERE delay_days > 0) / count(*) AS exact_pct
    FROM shipments GROUP BY origin_country HAVING count(*) >= 3) g) h
ORDER BY late_pct DESC, origin_country LIMIT 15
