SELECT a.actual, p.predicted, count(s.p)::BIGINT AS count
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
GROUP BY a.actual, p.predicted
