, c AS (
  SELECT sum(count) FILTER (WHERE actual = 0 AND predicted = 0)::DOUBLE AS tn, sum(count) FILTER (WHERE actual = 0 AND predicted = 1)::DOUBLE AS fp,
         sum(count) FILTER (WHERE actual = 1 AND predicted = 0)::DOUBLE AS fn, sum(count) FILTER (WHERE actual = 1 AND predicted = 1)::DOUBLE AS tp
  FROM (SELECT a.actual, p.predicted, count(s.p)::BIGINT AS count
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN (SELECT *, 0.5::DOUBLE * supplier_composite_risk + 0.125::DOUBLE * transport_risk_score AS p,
  (0.5::DOUBLE * supplier_composite_risk + 0.125::DOUBLE * transport_risk_score > 0.5)::INTEGER AS predicted FROM (SELECT shipment_id, transport_risk_score, coalesce(reliability_score, 0.0) AS reliability_score,
  coalesce(supplier_late_rate, 0.0) AS supplier_late_rate, coalesce(supplier_risk_index, 0.0) AS supplier_risk_index,
  coalesce(supplier_composite_risk, 0.0) AS supplier_composite_risk, coalesce(country_risk_score, 0.0) AS country_risk_score,
  coalesce(category_risk_score, 0.0) AS category_risk_score, coalesce(category_encoded, 0) AS category_encoded,
  coalesce(quantity_log, 0.0) AS quantity_log, is_bulk_order, coalesce(order_month, 0) AS order_month,
  coalesce(order_dayofweek, 0) AS order_dayofweek, coalesce(order_quarter, 0) AS order_quarter, is_month_end, is_q4,
  "mode_First_Class", "mode_Same_Day", "mode_Second_Class", "mode_Standard_Class", is_late
FROM feature_store) t) s ON s.is_late = a.actual AND s.predicted = p.predicted
GROUP BY a.actual, p.predicted) m
), k AS (
  SELECT *,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    tn + fp AS s0, tp + fn AS s1
  FROM c
), f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1 FROM k
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN s0 + s1 > 0 THEN (tp + tn) / (s0 + s1) ELSE 0 END, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), (s0 + s1)::BIGINT FROM f
