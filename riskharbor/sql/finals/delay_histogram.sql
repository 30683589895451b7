SELECT b.bin::INTEGER AS bin, e.a + (b.bin - 1) * (e.b - e.a) / 30 AS lower, e.a + b.bin * (e.b - e.a) / 30 AS upper,
  count(v.x)::BIGINT AS count
FROM (SELECT CASE WHEN min(delay_days) = max(delay_days) THEN min(delay_days) - 0.5 ELSE min(delay_days)::DOUBLE END AS a,
             CASE WHEN min(delay_days) = max(delay_days) THEN max(delay_days) + 0.5 ELSE max(delay_days)::DOUBLE END AS b
      FROM shipments) e
CROSS JOIN range(1, 31) b(bin)
LEFT JOIN (SELECT delay_days::DOUBLE AS x FROM shipments WHERE delay_days IS NOT NULL) v
  ON least(floor((v.x - e.a) * 30 / (e.b - e.a)) + 1, 30) = b.bin
GROUP BY b.bin, e.a, e.b
