-- standalone
SELECT scenario_id,
  CASE transport_mode WHEN 'Standard Class' THEN 1 WHEN 'Same Day' THEN 2 WHEN 'Second Class' THEN 3 ELSE 4 END AS transport_risk_score,
  reliability AS reliability_score, supplier_late_rate,
  round_even((0.7::DOUBLE * supplier_late_rate + 0.3::DOUBLE * (1 - reliability)) * 10000, 0) / 10000 AS supplier_risk_index,
  round_even((0.6::DOUBLE * (round_even((0.7::DOUBLE * supplier_late_rate + 0.3::DOUBLE * (1 - reliability)) * 10000, 0) / 10000) + 0.4::DOUBLE * (1 - reliability)) * 10000, 0) / 10000 AS supplier_composite_risk,
  country_risk AS country_risk_score, 0.55::DOUBLE AS category_risk_score, 1 AS category_encoded,
  ln(1 + quantity::DOUBLE) AS quantity_log, CASE WHEN quantity > 7 THEN 1 ELSE 0 END AS is_bulk_order,
  order_month, 2 AS order_dayofweek, ((order_month - 1) // 3 + 1)::INTEGER AS order_quarter, 0 AS is_month_end,
  CASE WHEN (order_month - 1) // 3 + 1 = 4 THEN 1 ELSE 0 END AS is_q4,
  (transport_mode = 'First Class')::INTEGER AS "mode_First_Class", (transport_mode = 'Same Day')::INTEGER AS "mode_Same_Day",
  (transport_mode = 'Second Class')::INTEGER AS "mode_Second_Class", (transport_mode = 'Standard Class')::INTEGER AS "mode_Standard_Class"
FROM whatif_scenarios
WHERE transport_mode IN ('First Class', 'Same Day', 'Second Class', 'Standard Class')
