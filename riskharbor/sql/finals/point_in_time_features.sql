, lined AS (
  SELECT l.*, e.order_id, e.late_delivery_risk AS late_flag
  FROM features l
  JOIN (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY line_no) AS rn FROM accepted) f ON f.rn = 1 AND f.shipment_id = l.shipment_id
  JOIN (SELECT DISTINCT line_no, order_id, late_delivery_risk FROM events) e ON e.line_no = f.line_no
), by_supplier AS (
  SELECT s.shipment_id, count(*) AS n, sum(p.is_late) AS late, sum(p.late_flag) AS flagged
  FROM lined s JOIN lined p ON p.supplier_id = s.supplier_id AND p.actual_date < s.scheduled_date AND p.shipment_id <> s.shipment_id
  GROUP BY s.shipment_id
), by_country AS (
  SELECT s.shipment_id, count(*) AS n, sum(p.is_late) AS late, sum(p.late_flag) AS flagged
  FROM lined s JOIN lined p ON p.origin_country = s.origin_country AND p.actual_date < s.scheduled_date AND p.shipment_id <> s.shipment_id
  GROUP BY s.shipment_id
), by_category AS (
  SELECT s.shipment_id, count(*) AS n, sum(p.is_late) AS late, sum(p.late_flag) AS flagged
  FROM lined s JOIN lined p ON p.product_category = s.product_category AND p.actual_date < s.scheduled_date AND p.shipment_id <> s.shipment_id
  GROUP BY s.shipment_id
), known AS (
  SELECT l.* EXCLUDE (reliability_score, supplier_late_rate, supplier_risk_index, supplier_composite_risk, country_risk_score, category_risk_score),
    round_even((1 - s.flagged / s.n) * 10000, 0) / 10000 AS reliability_score, s.late / s.n AS supplier_late_rate,
    coalesce(round_even(((s.n * (s.late / s.n) + 50 * 0.548::DOUBLE) / (s.n + 50)) * 10000, 0) / 10000, 0.548) AS supplier_risk_index,
    coalesce(round_even(((c.n * (c.late / c.n) + 50 * 0.548::DOUBLE) / (c.n + 50)) * 10000, 0) / 10000, 0.548) AS country_risk_score,
    coalesce(round_even(((k.n * (k.late / k.n) + 50 * 0.548::DOUBLE) / (k.n + 50)) * 10000, 0) / 10000, 0.548) AS category_risk_score
  FROM lined l LEFT JOIN by_supplier s USING (shipment_id) LEFT JOIN by_country c USING (shipment_id) LEFT JOIN by_category k USING (shipment_id)
)
SELECT shipment_id, scheduled_date, transport_risk_score, reliability_score, supplier_late_rate, supplier_risk_index,
  round_even((0.6::DOUBLE * supplier_risk_index + 0.4::DOUBLE * (1 - reliability_score)) * 10000, 0) / 10000 AS supplier_composite_risk,
  country_risk_score, category_risk_score, category_encoded, quantity_log, is_bulk_order, order_month, order_dayofweek, order_quarter,
  is_month_end, is_q4, "mode_First_Class", "mode_Same_Day", "mode_Second_Class", "mode_Standard_Class", is_late
FROM known
