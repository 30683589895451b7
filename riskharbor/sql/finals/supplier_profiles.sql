SELECT g.supplier_id, s.supplier_name, s.country, g.total_shipments, g.avg_composite_risk, g.avg_reliability, g.avg_country_risk,
  g.avg_transport_risk, g.late_rate, g.avg_category_risk
FROM (
  SELECT supplier_id, count(*) AS total_shipments, CASE WHEN count(supplier_composite_risk) > 0 THEN ((2 * sum(round(supplier_composite_risk * 10000)::BIGINT) * 10000 + 10000 * count(supplier_composite_risk)) // (2 * 10000 * count(supplier_composite_risk))) / 10000.0 END AS avg_composite_risk,
    CASE WHEN count(reliability_score) > 0 THEN ((2 * sum(round(reliability_score * 10000)::BIGINT) * 10000 + 10000 * count(reliability_score)) // (2 * 10000 * count(reliability_score))) / 10000.0 END AS avg_reliability, CASE WHEN count(country_risk_score) > 0 THEN ((2 * sum(round(country_risk_score * 10000)::BIGINT) * 10000 + 10000 * count(country_risk_score)) // (2 * 10000 * count(country_risk_score))) / 10000.0 END AS avg_country_risk,
    ((2 * sum(transport_risk_score) * 10000 + count(transport_risk_score)) // (2 * count(transport_risk_score))) / 10000.0 AS avg_transport_risk, ((2 * sum(is_late) * 10000 + count(is_late)) // (2 * count(is_late))) / 10000.0 AS late_rate,
    CASE WHEN count(category_risk_score) > 0 THEN ((2 * sum(round(category_risk_score * 10000)::BIGINT) * 10000 + 10000 * count(category_risk_score)) // (2 * 10000 * count(category_risk_score))) / 10000.0 END AS avg_category_risk
  FROM feature_store GROUP BY supplier_id HAVING count(*) >= 10
) g LEFT JOIN suppliers s ON g.supplier_id = s.supplier_id
