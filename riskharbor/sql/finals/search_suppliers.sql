SELECT s.supplier_id, s.supplier_name, p.country, s.avg_risk_score
FROM (SELECT g.supplier_id, s.supplier_name, g.n AS total_shipments,
  ((2 * g.late * 1000 + g.n) // (2 * g.n)) / 10.0 AS late_rate_pct,
  CASE WHEN g.nr > 0 THEN ((2 * g.sr * 1000 + 10000 * g.nr) // (2 * 10000 * g.nr)) / 1000.0 END AS avg_reliability,
  CASE WHEN g.nc > 0 THEN ((2 * g.sc * 1000 + 10000 * g.nc) // (2 * 10000 * g.nc)) / 1000.0 END AS avg_risk_score,
  CASE WHEN g.nk > 0 THEN ((2 * g.sk * 1000 + 10000 * g.nk) // (2 * 10000 * g.nk)) / 1000.0 END AS country_risk,
  g.dominant_transport
FROM (
  SELECT supplier_id, count(*) AS n, sum(is_late) AS late,
    sum(round(reliability_score * 10000)::BIGINT) AS sr, count(reliability_score) AS nr,
    sum(round(supplier_composite_risk * 10000)::BIGINT) AS sc, count(supplier_composite_risk) AS nc,
    sum(round(country_risk_score * 10000)::BIGINT) AS sk, count(country_risk_score) AS nk,
    arg_min(transport_mode, struct_pack(a := -mc, b := transport_mode)) AS dominant_transport
  FROM (SELECT *, count(*) OVER (PARTITION BY supplier_id, transport_mode) AS mc FROM feature_store) f
  GROUP BY supplier_id
  HAVING count(*) >= 10
) g
LEFT JOIN suppliers s ON g.supplier_id = s.supplier_id) s LEFT JOIN suppliers p ON s.supplier_id = p.supplier_id
