-- standalone
WITH r AS (
  SELECT request_id, json_extract(body, '$.features') AS f
  FROM scoring_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.features') = 'OBJECT'
),
v AS (
  SELECT request_id,
    json_extract(f, '$.transport_risk_score') AS transport_risk_score, json_extract(f, '$.reliability_score') AS reliability_score,
    json_extract(f, '$.supplier_late_rate') AS supplier_late_rate, json_extract(f, '$.supplier_risk_index') AS supplier_risk_index,
    json_extract(f, '$.supplier_composite_risk') AS supplier_composite_risk, json_extract(f, '$.country_risk_score') AS country_risk_score,
    json_extract(f, '$.category_risk_score') AS category_risk_score, json_extract(f, '$.category_encoded') AS category_encoded,
    json_extract(f, '$.quantity_log') AS quantity_log, json_extract(f, '$.is_bulk_order') AS is_bulk_order,
    json_extract(f, '$.order_month') AS order_month, json_extract(f, '$.order_dayofweek') AS order_dayofweek,
    json_extract(f, '$.order_quarter') AS order_quarter, json_extract(f, '$.is_month_end') AS is_month_end,
    json_extract(f, '$.is_q4') AS is_q4,
    coalesce(json_extract(f, '$."mode_First Class"'), json_extract(f, '$.mode_First_Class')) AS m1,
    coalesce(json_extract(f, '$."mode_Same Day"'), json_extract(f, '$.mode_Same_Day')) AS m2,
    coalesce(json_extract(f, '$."mode_Second Class"'), json_extract(f, '$.mode_Second_Class')) AS m3,
    coalesce(json_extract(f, '$."mode_Standard Class"'), json_extract(f, '$.mode_Standard_Class')) AS m4
  FROM r
)
SELECT request_id,
  trunc(coalesce(TRY_CAST(transport_risk_score AS DOUBLE), 0))::INTEGER AS transport_risk_score,
  coalesce(TRY_CAST(reliability_score AS DOUBLE), 0.0) AS reliability_score,
  coalesce(TRY_CAST(supplier_late_rate AS DOUBLE), 0.0) AS supplier_late_rate,
  coalesce(TRY_CAST(supplier_risk_index AS DOUBLE), 0.0) AS supplier_risk_index,
  coalesce(TRY_CAST(supplier_composite_risk AS DOUBLE), 0.0) AS supplier_composite_risk,
  coalesce(TRY_CAST(country_risk_score AS DOUBLE), 0.0) AS country_risk_score,
  coalesce(TRY_CAST(category_risk_score AS DOUBLE), 0.0) AS category_risk_score,
  trunc(coalesce(TRY_CAST(category_encoded AS DOUBLE), 0))::INTEGER AS category_encoded,
  coalesce(TRY_CAST(quantity_log AS DOUBLE), 0.0) AS quantity_log,
  trunc(coalesce(TRY_CAST(is_bulk_order AS DOUBLE), 0))::INTEGER AS is_bulk_order,
  trunc(coalesce(TRY_CAST(order_month AS DOUBLE), 0))::INTEGER AS order_month,
  trunc(coalesce(TRY_CAST(order_dayofweek AS DOUBLE), 0))::INTEGER AS order_dayofweek,
  trunc(coalesce(TRY_CAST(order_quarter AS DOUBLE), 0))::INTEGER AS order_quarter,
  trunc(coalesce(TRY_CAST(is_month_end AS DOUBLE), 0))::INTEGER AS is_month_end,
  trunc(coalesce(TRY_CAST(is_q4 AS DOUBLE), 0))::INTEGER AS is_q4,
  CASE WHEN json_type(m1) = 'BOOLEAN' THEN (m1::VARCHAR = 'true')::INTEGER ELSE trunc(coalesce(TRY_CAST(m1 AS DOUBLE), 0))::INTEGER END AS "mode_First_Class",
  CASE WHEN json_type(m2) = 'BOOLEAN' THEN (m2::VARCHAR = 'true')::INTEGER ELSE trunc(coalesce(TRY_CAST(m2 AS DOUBLE), 0))::INTEGER END AS "mode_Same_Day",
  CASE WHEN json_type(m3) = 'BOOLEAN' THEN (m3::VARCHAR = 'true')::INTEGER ELSE trunc(coalesce(TRY_CAST(m3 AS DOUBLE), 0))::INTEGER END AS "mode_Second_Class",
  CASE WHEN json_type(m4) = 'BOOLEAN' THEN (m4::VARCHAR = 'true')::INTEGER ELSE trunc(coalesce(TRY_CAST(m4 AS DOUBLE), 0))::INTEGER END AS "mode_Standard_Class"
FROM v
