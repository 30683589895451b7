SELECT transport_mode, count(*) AS total, sum(is_late)::BIGINT AS late_count,
  ((2 * sum(is_late) * 1000 + count(*)) // (2 * count(*))) / 10.0 AS late_rate_pct,
  ((2 * sum(transport_risk_score) * 100 + count(*)) // (2 * count(*))) / 100.0 AS avg_risk_score
FROM feature_store GROUP BY transport_mode
