SELECT count(*) AS rows,
  100.0 * count(*) FILTER (WHERE status = 'Late delivery') / count(*) AS late_status_pct,
  avg(delay_days) FILTER (WHERE delay_days > 0) AS mean_positive_delay,
  (SELECT transport_mode FROM (SELECT transport_mode, count(*) FILTER (WHERE delay_days > 0) / count(*) AS share FROM enriched GROUP BY transport_mode) m
   ORDER BY share DESC, transport_mode LIMIT 1) AS worst_mode,
  (SELECT origin_country FROM enriched WHERE reliability_score IS NOT NULL ORDER BY reliability_score DESC, origin_country LIMIT 1) AS most_reliable_country,
  (SELECT origin_country FROM enriched WHERE reliability_score IS NOT NULL ORDER BY reliability_score, origin_country LIMIT 1) AS least_reliable_country,
  count(DISTINCT origin_country) AS distinct_countries, min(delay_days) AS min_delay, max(delay_days) AS max_delay
FROM enriched
