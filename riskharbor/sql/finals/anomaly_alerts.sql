SELECT f.supplier_id, s.supplier_name, f.anomaly_score, p.avg_composite_risk AS risk_score, DATE '2018-02-01' AS detection_date
FROM (SELECT supplier_id, raw_score,
  CASE WHEN hi > lo THEN round_even((raw_score - lo) / (hi - lo) * 10000, 0) / 10000 ELSE 0.0 END AS anomaly_score,
  (raw_score > t)::INTEGER AS is_anomaly
FROM (SELECT *, quantile_cont(raw_score, 0.95) OVER () AS t, min(raw_score) OVER () AS lo, max(raw_score) OVER () AS hi
      FROM (SELECT supplier_id, z_avg_composite_risk * z_avg_composite_risk + z_avg_reliability * z_avg_reliability + z_avg_country_risk * z_avg_country_risk + z_avg_transport_risk * z_avg_transport_risk + z_late_rate * z_late_rate + z_total_shipments * z_total_shipments + z_avg_category_risk * z_avg_category_risk AS raw_score FROM (SELECT supplier_id,
  CASE WHEN stddev_pop(coalesce(avg_composite_risk, 0)::DOUBLE) OVER () > 0 THEN (coalesce(avg_composite_risk, 0)::DOUBLE - avg(coalesce(avg_composite_risk, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce(avg_composite_risk, 0)::DOUBLE) OVER () ELSE 0.0 END AS z_avg_composite_risk,
  CASE WHEN stddev_pop(coalesce(avg_reliability, 0)::DOUBLE) OVER () > 0 THEN (coalesce(avg_reliability, 0)::DOUBLE - avg(coalesce(avg_reliability, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce(avg_reliability, 0)::DOUBLE) OVER () ELSE 0.0 END AS z_avg_reliability,
  CASE WHEN stddev_pop(coalesce(avg_country_risk, 0)::DOUBLE) OVER () > 0 THEN (coalesce(avg_country_risk, 0)::DOUBLE - avg(coalesce(avg_country_risk, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce(avg_country_risk, 0)::DOUBLE) OVER () ELSE 0.0 END AS z_avg_country_risk,
  CASE WHEN stddev_pop(coalesce(avg_transport_risk, 0)::DOUBLE) OVER () > 0 THEN (coalesce(avg_transport_risk, 0)::DOUBLE - avg(coalesce(avg_transport_risk, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce(avg_transport_risk, 0)::DOUBLE) OVER () ELSE 0.0 END AS z_avg_transport_risk,
  CASE WHEN stddev_pop(coalesce(late_rate, 0)::DOUBLE) OVER () > 0 THEN (coalesce(late_rate, 0)::DOUBLE - avg(coalesce(late_rate, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce(late_rate, 0)::DOUBLE) OVER () ELSE 0.0 END AS z_late_rate,
  CASE WHEN stddev_pop(coalesce(total_shipments, 0)::DOUBLE) OVER () > 0 THEN (coalesce(total_shipments, 0)::DOUBLE - avg(coalesce(total_shipments, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce(total_shipments, 0)::DOUBLE) OVER () ELSE 0.0 END AS z_total_shipments,
  CASE WHEN stddev_pop(coalesce(avg_category_risk, 0)::DOUBLE) OVER () > 0 THEN (coalesce(avg_category_risk, 0)::DOUBLE - avg(coalesce(avg_category_risk, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce(avg_category_risk, 0)::DOUBLE) OVER () ELSE 0.0 END AS z_avg_category_risk
FROM (SELECT g.supplier_id, s.supplier_name, s.country, g.total_shipments, g.avg_composite_risk, g.avg_reliability, g.avg_country_risk,
  g.avg_transport_risk, g.late_rate, g.avg_category_risk
FROM (
  SELECT supplier_id, count(*) AS total_shipments, CASE WHEN count(supplier_composite_risk) > 0 THEN ((2 * sum(round(supplier_composite_risk * 10000)::BIGINT) * 10000 + 10000 * count(supplier_composite_risk)) // (2 * 10000 * count(supplier_composite_risk))) / 10000.0 END AS avg_composite_risk,
    CASE WHEN count(reliability_score) > 0 THEN ((2 * sum(round(reliability_score * 10000)::BIGINT) * 10000 + 10000 * count(reliability_score)) // (2 * 10000 * count(reliability_score))) / 10000.0 END AS avg_reliability, CASE WHEN count(country_risk_score) > 0 THEN ((2 * sum(round(country_risk_score * 10000)::BIGINT) * 10000 + 10000 * count(country_risk_score)) // (2 * 10000 * count(country_risk_score))) / 10000.0 END AS avg_country_risk,
    ((2 * sum(transport_risk_score) * 10000 + count(transport_risk_score)) // (2 * count(transport_risk_score))) / 10000.0 AS avg_transport_risk, ((2 * sum(is_late) * 10000 + count(is_late)) // (2 * count(is_late))) / 10000.0 AS late_rate,
    CASE WHEN count(category_risk_score) > 0 THEN ((2 * sum(round(category_risk_score * 10000)::BIGINT) * 10000 + 10000 * count(category_risk_score)) // (2 * 10000 * count(category_risk_score))) / 10000.0 END AS avg_category_risk
  FROM feature_store GROUP BY supplier_id HAVING count(*) >= 10
) g LEFT JOIN suppliers s ON g.supplier_id = s.supplier_id) p) z) r) q) f LEFT JOIN suppliers s ON f.supplier_id = s.supplier_id
LEFT JOIN (SELECT g.supplier_id, s.supplier_name, s.country, g.total_shipments, g.avg_composite_risk, g.avg_reliability, g.avg_country_risk,
  g.avg_transport_risk, g.late_rate, g.avg_category_risk
FROM (
  SELECT supplier_id, count(*) AS total_shipments, CASE WHEN count(supplier_composite_risk) > 0 THEN ((2 * sum(round(supplier_composite_risk * 10000)::BIGINT) * 10000 + 10000 * count(supplier_composite_risk)) // (2 * 10000 * count(supplier_composite_risk))) / 10000.0 END AS avg_composite_risk,
    CASE WHEN count(reliability_score) > 0 THEN ((2 * sum(round(reliability_score * 10000)::BIGINT) * 10000 + 10000 * count(reliability_score)) // (2 * 10000 * count(reliability_score))) / 10000.0 END AS avg_reliability, CASE WHEN count(country_risk_score) > 0 THEN ((2 * sum(round(country_risk_score * 10000)::BIGINT) * 10000 + 10000 * count(country_risk_score)) // (2 * 10000 * count(country_risk_score))) / 10000.0 END AS avg_country_risk,
    ((2 * sum(transport_risk_score) * 10000 + count(transport_risk_score)) // (2 * count(transport_risk_score))) / 10000.0 AS avg_transport_risk, ((2 * sum(is_late) * 10000 + count(is_late)) // (2 * count(is_late))) / 10000.0 AS late_rate,
    CASE WHEN count(category_risk_score) > 0 THEN ((2 * sum(round(category_risk_score * 10000)::BIGINT) * 10000 + 10000 * count(category_risk_score)) // (2 * 10000 * count(category_risk_score))) / 10000.0 END AS avg_category_risk
  FROM feature_store GROUP BY supplier_id HAVING count(*) >= 10
) g LEFT JOIN suppliers s ON g.supplier_id = s.supplier_id) p ON f.supplier_id = p.supplier_id
WHERE f.is_anomaly = 1
ORDER BY f.anomaly_score DESC, f.supplier_id
