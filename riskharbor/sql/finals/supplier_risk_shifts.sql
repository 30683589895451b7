, lined AS (
  SELECT l.*, e.order_id, e.late_delivery_risk AS late_flag
  FROM features l
  JOIN (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY line_no) AS rn FROM accepted) f ON f.rn = 1 AND f.shipment_id = l.shipment_id
  JOIN (SELECT DISTINCT line_no, order_id, late_delivery_risk FROM events) e ON e.line_no = f.line_no
), months AS (
  SELECT supplier_id, month, count(*) AS orders, sum(late) AS late
  FROM (SELECT supplier_id, date_trunc('month', scheduled_date)::DATE AS month, order_id, max(is_late) AS late
        FROM lined WHERE scheduled_date IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
), both_periods AS (
  SELECT m.supplier_id, m.month, m.orders, m.late, coalesce(sum(e.orders), 0) AS earlier_orders, coalesce(sum(e.late), 0) AS earlier_late
  FROM months m LEFT JOIN months e ON e.supplier_id = m.supplier_id AND e.month < m.month
  GROUP BY ALL
), compared AS (
  SELECT *, late / orders AS late_rate, CASE WHEN earlier_orders > 0 THEN earlier_late / earlier_orders END AS earlier_late_rate,
    (late + earlier_late) / (orders + earlier_orders) AS p
  FROM both_periods
), tested AS (
  SELECT *, CASE WHEN earlier_orders > 0 AND p > 0 AND p < 1
    THEN (late_rate - earlier_late_rate) / sqrt(p * (1 - p) * (1 / orders + 1 / earlier_orders)) END AS z_score
  FROM compared
)
SELECT supplier_id, month, orders, late_rate, earlier_orders::BIGINT AS earlier_orders, earlier_late_rate, z_score,
  coalesce(z_score > 1.96 AND orders >= 10 AND earlier_orders >= 10, false) AS worsened
FROM tested
