SELECT count(*) FILTER (WHERE risk_score >= 75) AS critical_count,
  count(*) FILTER (WHERE risk_score >= 55) AS high_count
FROM (SELECT rank, shipment_id, supplier_name, risk_score,
  CASE WHEN risk_score >= 75 THEN 'CRITICAL' WHEN risk_score >= 55 THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM (SELECT a.rank, a.shipment_id, a.supplier_id, p.supplier_name, a.origin_country, a.destination_country,
  a.transport_mode, a.product_category, a.scheduled_date,
  round(a.supplier_composite_risk::DECIMAL(28,10) * 100, 1)::DOUBLE AS risk_score,
  round(a.country_risk_score::DECIMAL(28,10) * 100, 1)::DOUBLE AS country_risk,
  a.transport_risk_score, a.is_late
FROM (
  SELECT *, (row_number() OVER (ORDER BY supplier_composite_risk DESC NULLS FIRST, shipment_id))::INTEGER AS rank
  FROM features WHERE supplier_composite_risk > 0.65 OR transport_risk_score = 4
) a LEFT JOIN suppliers p ON a.supplier_id = p.supplier_id
WHERE a.rank <= 100) a WHERE rank <= 20) f
