SELECT a.c AS col_a, b.c AS col_b,
  round_even(CASE
    WHEN a.c = 'delay_days' AND b.c = 'delay_days' THEN x.dd WHEN a.c = 'quantity' AND b.c = 'quantity' THEN x.qq
    WHEN a.c = 'reliability_score' AND b.c = 'reliability_score' THEN x.rr
    WHEN (a.c, b.c) IN (('delay_days', 'quantity'), ('quantity', 'delay_days')) THEN x.dq
    WHEN (a.c, b.c) IN (('delay_days', 'reliability_score'), ('reliability_score', 'delay_days')) THEN x.dr
    ELSE x.qr END * 1000, 0) / 1000 AS corr
FROM (VALUES ('delay_days'), ('quantity'), ('reliability_score')) a(c)
CROSS JOIN (VALUES ('delay_days'), ('quantity'), ('reliability_score')) b(c)
CROSS JOIN (
  SELECT
    CASE WHEN stddev_samp(delay_days) > 0 THEN covar_samp(delay_days, delay_days) / (stddev_samp(delay_days) * stddev_samp(delay_days)) END AS dd,
    CASE WHEN stddev_samp(quantity) > 0 THEN covar_samp(quantity, quantity) / (stddev_samp(quantity) * stddev_samp(quantity)) END AS qq,
    CASE WHEN stddev_samp(reliability_score) > 0 THEN covar_samp(reliability_score, reliability_score) / (stddev_samp(reliability_score) * stddev_samp(reliability_score)) END AS rr,
    CASE WHEN stddev_samp(delay_days) > 0 AND stddev_samp(quantity) > 0 THEN corr(delay_days, quantity) END AS dq,
    (SELECT CASE WHEN stddev_samp(delay_days) > 0 AND stddev_samp(reliability_score) > 0 THEN corr(delay_days, reliability_score) END FROM enriched WHERE delay_days IS NOT NULL AND reliability_score IS NOT NULL) AS dr,
    (SELECT CASE WHEN stddev_samp(quantity) > 0 AND stddev_samp(reliability_score) > 0 THEN corr(quantity, reliability_score) END FROM enriched WHERE quantity IS NOT NULL AND reliability_score IS NOT NULL) AS qr
  FROM enriched
) x
