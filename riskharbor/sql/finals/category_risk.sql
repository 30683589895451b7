SELECT product_category, total, late_rate_pct, risk_score FROM (
  SELECT product_category, count(*) AS total,
    ((2 * sum(is_late) * 1000 + count(*)) // (2 * count(*))) / 10.0 AS late_rate_pct,
    CASE WHEN count(category_risk_score) > 0 THEN
      ((2 * sum(round(category_risk_score * 10000)::BIGINT) * 1000 + 10000 * count(category_risk_score)) // (2 * 10000 * count(category_risk_score))) / 1000.0 END AS risk_score
  FROM features GROUP BY product_category
) c
ORDER BY late_rate_pct DESC, product_category LIMIT 15
