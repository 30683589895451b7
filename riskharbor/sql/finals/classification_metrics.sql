SELECT round_even(CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END * 10000, 0) / 10000 AS accuracy,
  round_even(prec * 10000, 0) / 10000 AS precision, round_even(rec * 10000, 0) / 10000 AS recall,
  round_even(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * 10000, 0) / 10000 AS f1,
  round_even(auc * 10000, 0) / 10000 AS roc_auc
FROM (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec
  FROM (
    SELECT count(*) FILTER (WHERE is_late = 1 AND predicted = 1)::DOUBLE AS tp, count(*) FILTER (WHERE is_late = 0 AND predicted = 1)::DOUBLE AS fp,
      count(*) FILTER (WHERE is_late = 0 AND predicted = 0)::DOUBLE AS tn, count(*) FILTER (WHERE is_late = 1 AND predicted = 0)::DOUBLE AS fn
    FROM (SELECT *, 0.5::DOUBLE * supplier_composite_risk + 0.125::DOUBLE * transport_risk_score AS p,
  (0.5::DOUBLE * supplier_composite_risk + 0.125::DOUBLE * transport_risk_score > 0.5)::INTEGER AS predicted FROM (SELECT shipment_id, transport_risk_score, coalesce(reliability_score, 0.0) AS reliability_score,
  coalesce(supplier_late_rate, 0.0) AS supplier_late_rate, coalesce(supplier_risk_index, 0.0) AS supplier_risk_index,
  coalesce(supplier_composite_risk, 0.0) AS supplier_composite_risk, coalesce(country_risk_score, 0.0) AS country_risk_score,
  coalesce(category_risk_score, 0.0) AS category_risk_score, coalesce(category_encoded, 0) AS category_encoded,
  coalesce(quantity_log, 0.0) AS quantity_log, is_bulk_order, coalesce(order_month, 0) AS order_month,
  coalesce(order_dayofweek, 0) AS order_dayofweek, coalesce(order_quarter, 0) AS order_quarter, is_month_end, is_q4,
  "mode_First_Class", "mode_Same_Day", "mode_Second_Class", "mode_Standard_Class", is_late
FROM feature_store) t) s
  ) c
  CROSS JOIN (
    SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
    FROM (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
          FROM (SELECT p, count(*) FILTER (WHERE is_late = 1) AS pos, count(*) FILTER (WHERE is_late <> 1) AS neg FROM (SELECT *, 0.5::DOUBLE * supplier_composite_risk + 0.125::DOUBLE * transport_risk_score AS p,
  (0.5::DOUBLE * supplier_composite_risk + 0.125::DOUBLE * transport_risk_score > 0.5)::INTEGER AS predicted FROM (SELECT shipment_id, transport_risk_score, coalesce(reliability_score, 0.0) AS reliability_score,
  coalesce(supplier_late_rate, 0.0) AS supplier_late_rate, coalesce(supplier_risk_index, 0.0) AS supplier_risk_index,
  coalesce(supplier_composite_risk, 0.0) AS supplier_composite_risk, coalesce(country_risk_score, 0.0) AS country_risk_score,
  coalesce(category_risk_score, 0.0) AS category_risk_score, coalesce(category_encoded, 0) AS category_encoded,
  coalesce(quantity_log, 0.0) AS quantity_log, is_bulk_order, coalesce(order_month, 0) AS order_month,
  coalesce(order_dayofweek, 0) AS order_dayofweek, coalesce(order_quarter, 0) AS order_quarter, is_month_end, is_q4,
  "mode_First_Class", "mode_Same_Day", "mode_Second_Class", "mode_Standard_Class", is_late
FROM feature_store) t) s GROUP BY p) g) r
  ) a
) m
