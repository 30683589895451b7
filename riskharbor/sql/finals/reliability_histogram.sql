SELECT b.bin::INTEGER AS bin, e.a + (b.bin - 1) * (e.b - e.a) / 20 AS lower, e.a + b.bin * (e.b - e.a) / 20 AS upper,
  count(v.x)::BIGINT AS count
FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b
      FROM (SELECT DISTINCT supplier_id, reliability_score AS x, origin_country FROM enriched WHERE reliability_score IS NOT NULL) d) e
CROSS JOIN range(1, 21) b(bin)
LEFT JOIN (SELECT DISTINCT supplier_id, reliability_score AS x, origin_country FROM enriched WHERE reliability_score IS NOT NULL) v
  ON least(floor((v.x - e.a) * 20 / (e.b - e.a)) + 1, 20) = b.bin
GROUP BY b.bin, e.a, e.b
