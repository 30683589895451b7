SELECT order_month, order_quarter, count(*) AS total_shipments, sum(is_late)::BIGINT AS late_shipments,
  ((2 * sum(is_late) * 1000 + count(*)) // (2 * count(*))) / 10.0 AS late_rate_pct,
  CASE WHEN count(reliability_score) > 0 THEN
    ((2 * sum(round(reliability_score * 10000)::BIGINT) * 1000 + 10000 * count(reliability_score)) // (2 * 10000 * count(reliability_score))) / 1000.0 END AS avg_reliability
FROM feature_store GROUP BY order_month, order_quarter
