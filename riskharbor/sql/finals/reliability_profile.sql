SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY reliability_score, supplier_id, origin_country))::INTEGER AS rank,
    supplier_id, origin_country, reliability_score,
    min(reliability_score) OVER () AS min_reliability, max(reliability_score) OVER () AS max_reliability,
    avg(reliability_score) OVER () AS mean_reliability
  FROM (SELECT DISTINCT supplier_id, reliability_score, origin_country FROM enriched WHERE reliability_score IS NOT NULL) d
) r WHERE rank <= 10
