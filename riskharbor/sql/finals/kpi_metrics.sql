SELECT count(*) AS total_shipments,
  coalesce(sum(is_late), 0)::BIGINT AS total_late,
  CASE WHEN count(*) > 0 THEN ((2 * sum(is_late) * 1000 + count(*)) // (2 * count(*))) / 10.0 END AS late_rate_pct,
  CASE WHEN count(reliability_score) > 0 THEN
    ((2 * sum(round(reliability_score * 10000)::BIGINT) * 1000 + 10000 * count(reliability_score)) // (2 * 10000 * count(reliability_score))) / 1000.0 END AS avg_reliability,
  count(*) FILTER (WHERE transport_risk_score = 4) AS first_class_count,
  count(*) FILTER (WHERE country_risk_score > 0.7) AS high_risk_country_count,
  count(DISTINCT origin_country) FILTER (WHERE country_risk_score > 0.7) AS high_risk_country_distinct
FROM feature_store
