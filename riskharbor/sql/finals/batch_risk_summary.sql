-- standalone
WITH r AS (
  SELECT request_id, body,
    CASE WHEN body IS NULL THEN 'null' WHEN NOT json_valid(body) THEN 'bad'
         WHEN json_type(body) <> 'OBJECT' THEN 'bad' WHEN coalesce(json_type(body, '$.features'), '') <> 'OBJECT' THEN 'bad'
         ELSE 'ok' END AS state
  FROM scoring_requests
),
v AS (
  SELECT request_id, state,
    CASE WHEN state = 'ok' THEN json_extract_string(body, '$.shipment_id') END AS shipment_id,
    json_extract(body, '$.features.transport_risk_score') AS v_transport_risk_score,
    json_extract(body, '$.features.reliability_score') AS v_reliability_score,
    json_extract(body, '$.features.supplier_late_rate') AS v_supplier_late_rate,
    json_extract(body, '$.features.supplier_risk_index') AS v_supplier_risk_index,
    json_extract(body, '$.features.supplier_composite_risk') AS v_supplier_composite_risk,
    json_extract(body, '$.features.country_risk_score') AS v_country_risk_score,
    json_extract(body, '$.features.category_risk_score') AS v_category_risk_score,
    json_extract(body, '$.features.category_encoded') AS v_category_encoded,
    json_extract(body, '$.features.quantity_log') AS v_quantity_log,
    json_extract(body, '$.features.is_bulk_order') AS v_is_bulk_order,
    json_extract(body, '$.features.order_month') AS v_order_month,
    json_extract(body, '$.features.order_dayofweek') AS v_order_dayofweek,
    json_extract(body, '$.features.order_quarter') AS v_order_quarter,
    json_extract(body, '$.features.is_month_end') AS v_is_month_end,
    json_extract(body, '$.features.is_q4') AS v_is_q4,
    coalesce(json_extract(body, '$.features."mode_First Class"'), json_extract(body, '$.features.mode_First_Class')) AS v_mode_First_Class,
    coalesce(json_extract(body, '$.features."mode_Same Day"'), json_extract(body, '$.features.mode_Same_Day')) AS v_mode_Same_Day,
    coalesce(json_extract(body, '$.features."mode_Second Class"'), json_extract(body, '$.features.mode_Second_Class')) AS v_mode_Second_Class,
    coalesce(json_extract(body, '$.features."mode_Standard Class"'), json_extract(body, '$.features.mode_Standard_Class')) AS v_mode_Standard_Class
  FROM (SELECT request_id, state, CASE WHEN state = 'ok' THEN body END AS body FROM r) x
),
checked AS (
  SELECT *,
    CASE WHEN state = 'null' THEN ['body_null'] WHEN state = 'bad' THEN ['malformed'] ELSE list_filter([
      CASE WHEN v_transport_risk_score IS NULL THEN 'missing:transport_risk_score' WHEN json_type(v_transport_risk_score) = 'NULL' THEN 'null:transport_risk_score' WHEN NOT (json_type(v_transport_risk_score) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_transport_risk_score AS DOUBLE) = floor(TRY_CAST(v_transport_risk_score AS DOUBLE))) THEN 'type:transport_risk_score' WHEN NOT (TRY_CAST(v_transport_risk_score AS DOUBLE) >= 1 AND TRY_CAST(v_transport_risk_score AS DOUBLE) <= 4) THEN 'range:transport_risk_score' END,
      CASE WHEN v_reliability_score IS NULL THEN 'missing:reliability_score' WHEN json_type(v_reliability_score) = 'NULL' THEN 'null:reliability_score' WHEN NOT (json_type(v_reliability_score) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:reliability_score' WHEN NOT (TRY_CAST(v_reliability_score AS DOUBLE) >= 0 AND TRY_CAST(v_reliability_score AS DOUBLE) <= 1) THEN 'range:reliability_score' END,
      CASE WHEN v_supplier_late_rate IS NULL THEN 'missing:supplier_late_rate' WHEN json_type(v_supplier_late_rate) = 'NULL' THEN 'null:supplier_late_rate' WHEN NOT (json_type(v_supplier_late_rate) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:supplier_late_rate' WHEN NOT (TRY_CAST(v_supplier_late_rate AS DOUBLE) >= 0 AND TRY_CAST(v_supplier_late_rate AS DOUBLE) <= 1) THEN 'range:supplier_late_rate' END,
      CASE WHEN v_supplier_risk_index IS NULL THEN 'missing:supplier_risk_index' WHEN json_type(v_supplier_risk_index) = 'NULL' THEN 'null:supplier_risk_index' WHEN NOT (json_type(v_supplier_risk_index) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:supplier_risk_index' WHEN NOT (TRY_CAST(v_supplier_risk_index AS DOUBLE) >= 0 AND TRY_CAST(v_supplier_risk_index AS DOUBLE) <= 1) THEN 'range:supplier_risk_index' END,
      CASE WHEN v_supplier_composite_risk IS NULL THEN 'missing:supplier_composite_risk' WHEN json_type(v_supplier_composite_risk) = 'NULL' THEN 'null:supplier_composite_risk' WHEN NOT (json_type(v_supplier_composite_risk) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:supplier_composite_risk' WHEN NOT (TRY_CAST(v_supplier_composite_risk AS DOUBLE) >= 0 AND TRY_CAST(v_supplier_composite_risk AS DOUBLE) <= 1) THEN 'range:supplier_composite_risk' END,
      CASE WHEN v_country_risk_score IS NULL THEN 'missing:country_risk_score' WHEN json_type(v_country_risk_score) = 'NULL' THEN 'null:country_risk_score' WHEN NOT (json_type(v_country_risk_score) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:country_risk_score' WHEN NOT (TRY_CAST(v_country_risk_score AS DOUBLE) >= 0 AND TRY_CAST(v_country_risk_score AS DOUBLE) <= 1) THEN 'range:country_risk_score' END,
      CASE WHEN v_category_risk_score IS NULL THEN 'missing:category_risk_score' WHEN json_type(v_category_risk_score) = 'NULL' THEN 'null:category_risk_score' WHEN NOT (json_type(v_category_risk_score) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:category_risk_score' WHEN NOT (TRY_CAST(v_category_risk_score AS DOUBLE) >= 0 AND TRY_CAST(v_category_risk_score AS DOUBLE) <= 1) THEN 'range:category_risk_score' END,
      CASE WHEN v_category_encoded IS NULL THEN 'missing:category_encoded' WHEN json_type(v_category_encoded) = 'NULL' THEN 'null:category_encoded' WHEN NOT (json_type(v_category_encoded) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_category_encoded AS DOUBLE) = floor(TRY_CAST(v_category_encoded AS DOUBLE))) THEN 'type:category_encoded' WHEN NOT (TRY_CAST(v_category_encoded AS DOUBLE) >= 0) THEN 'range:category_encoded' END,
      CASE WHEN v_quantity_log IS NULL THEN 'missing:quantity_log' WHEN json_type(v_quantity_log) = 'NULL' THEN 'null:quantity_log' WHEN NOT (json_type(v_quantity_log) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'type:quantity_log' WHEN NOT (TRY_CAST(v_quantity_log AS DOUBLE) >= 0) THEN 'range:quantity_log' END,
      CASE WHEN v_is_bulk_order IS NULL THEN 'missing:is_bulk_order' WHEN json_type(v_is_bulk_order) = 'NULL' THEN 'null:is_bulk_order' WHEN NOT (json_type(v_is_bulk_order) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_is_bulk_order AS DOUBLE) = floor(TRY_CAST(v_is_bulk_order AS DOUBLE))) THEN 'type:is_bulk_order' WHEN NOT (TRY_CAST(v_is_bulk_order AS DOUBLE) >= 0 AND TRY_CAST(v_is_bulk_order AS DOUBLE) <= 1) THEN 'range:is_bulk_order' END,
      CASE WHEN v_order_month IS NULL THEN 'missing:order_month' WHEN json_type(v_order_month) = 'NULL' THEN 'null:order_month' WHEN NOT (json_type(v_order_month) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_order_month AS DOUBLE) = floor(TRY_CAST(v_order_month AS DOUBLE))) THEN 'type:order_month' WHEN NOT (TRY_CAST(v_order_month AS DOUBLE) >= 1 AND TRY_CAST(v_order_month AS DOUBLE) <= 12) THEN 'range:order_month' END,
      CASE WHEN v_order_dayofweek IS NULL THEN 'missing:order_dayofweek' WHEN json_type(v_order_dayofweek) = 'NULL' THEN 'null:order_dayofweek' WHEN NOT (json_type(v_order_dayofweek) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_order_dayofweek AS DOUBLE) = floor(TRY_CAST(v_order_dayofweek AS DOUBLE))) THEN 'type:order_dayofweek' WHEN NOT (TRY_CAST(v_order_dayofweek AS DOUBLE) >= 0 AND TRY_CAST(v_order_dayofweek AS DOUBLE) <= 6) THEN 'range:order_dayofweek' END,
      CASE WHEN v_order_quarter IS NULL THEN 'missing:order_quarter' WHEN json_type(v_order_quarter) = 'NULL' THEN 'null:order_quarter' WHEN NOT (json_type(v_order_quarter) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_order_quarter AS DOUBLE) = floor(TRY_CAST(v_order_quarter AS DOUBLE))) THEN 'type:order_quarter' WHEN NOT (TRY_CAST(v_order_quarter AS DOUBLE) >= 1 AND TRY_CAST(v_order_quarter AS DOUBLE) <= 4) THEN 'range:order_quarter' END,
      CASE WHEN v_is_month_end IS NULL THEN 'missing:is_month_end' WHEN json_type(v_is_month_end) = 'NULL' THEN 'null:is_month_end' WHEN NOT (json_type(v_is_month_end) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_is_month_end AS DOUBLE) = floor(TRY_CAST(v_is_month_end AS DOUBLE))) THEN 'type:is_month_end' WHEN NOT (TRY_CAST(v_is_month_end AS DOUBLE) >= 0 AND TRY_CAST(v_is_month_end AS DOUBLE) <= 1) THEN 'range:is_month_end' END,
      CASE WHEN v_is_q4 IS NULL THEN 'missing:is_q4' WHEN json_type(v_is_q4) = 'NULL' THEN 'null:is_q4' WHEN NOT (json_type(v_is_q4) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_is_q4 AS DOUBLE) = floor(TRY_CAST(v_is_q4 AS DOUBLE))) THEN 'type:is_q4' WHEN NOT (TRY_CAST(v_is_q4 AS DOUBLE) >= 0 AND TRY_CAST(v_is_q4 AS DOUBLE) <= 1) THEN 'range:is_q4' END,
      CASE WHEN v_mode_First_Class IS NULL THEN 'missing:mode_First Class' WHEN json_type(v_mode_First_Class) = 'NULL' THEN 'null:mode_First Class' WHEN NOT (json_type(v_mode_First_Class) = 'BOOLEAN' OR ((json_type(v_mode_First_Class) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_mode_First_Class AS DOUBLE) = floor(TRY_CAST(v_mode_First_Class AS DOUBLE))) AND TRY_CAST(v_mode_First_Class AS DOUBLE) IN (0, 1))) THEN 'type:mode_First Class' WHEN NOT (true) THEN 'range:mode_First Class' END,
      CASE WHEN v_mode_Same_Day IS NULL THEN 'missing:mode_Same Day' WHEN json_type(v_mode_Same_Day) = 'NULL' THEN 'null:mode_Same Day' WHEN NOT (json_type(v_mode_Same_Day) = 'BOOLEAN' OR ((json_type(v_mode_Same_Day) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_mode_Same_Day AS DOUBLE) = floor(TRY_CAST(v_mode_Same_Day AS DOUBLE))) AND TRY_CAST(v_mode_Same_Day AS DOUBLE) IN (0, 1))) THEN 'type:mode_Same Day' WHEN NOT (true) THEN 'range:mode_Same Day' END,
      CASE WHEN v_mode_Second_Class IS NULL THEN 'missing:mode_Second Class' WHEN json_type(v_mode_Second_Class) = 'NULL' THEN 'null:mode_Second Class' WHEN NOT (json_type(v_mode_Second_Class) = 'BOOLEAN' OR ((json_type(v_mode_Second_Class) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_mode_Second_Class AS DOUBLE) = floor(TRY_CAST(v_mode_Second_Class AS DOUBLE))) AND TRY_CAST(v_mode_Second_Class AS DOUBLE) IN (0, 1))) THEN 'type:mode_Second Class' WHEN NOT (true) THEN 'range:mode_Second Class' END,
      CASE WHEN v_mode_Standard_Class IS NULL THEN 'missing:mode_Standard Class' WHEN json_type(v_mode_Standard_Class) = 'NULL' THEN 'null:mode_Standard Class' WHEN NOT (json_type(v_mode_Standard_Class) = 'BOOLEAN' OR ((json_type(v_mode_Standard_Class) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(v_mode_Standard_Class AS DOUBLE) = floor(TRY_CAST(v_mode_Standard_Class AS DOUBLE))) AND TRY_CAST(v_mode_Standard_Class AS DOUBLE) IN (0, 1))) THEN 'type:mode_Standard Class' WHEN NOT (true) THEN 'range:mode_Standard Class' END
    ], lambda x: x IS NOT NULL) END AS reasons
  FROM v
)
, valid AS (
  SELECT request_id,
    TRY_CAST(v_transport_risk_score AS DOUBLE) AS transport_risk_score,
    TRY_CAST(v_reliability_score AS DOUBLE) AS reliability_score,
    TRY_CAST(v_supplier_late_rate AS DOUBLE) AS supplier_late_rate,
    TRY_CAST(v_supplier_risk_index AS DOUBLE) AS supplier_risk_index,
    TRY_CAST(v_supplier_composite_risk AS DOUBLE) AS supplier_composite_risk,
    TRY_CAST(v_country_risk_score AS DOUBLE) AS country_risk_score,
    TRY_CAST(v_category_risk_score AS DOUBLE) AS category_risk_score,
    TRY_CAST(v_category_encoded AS DOUBLE) AS category_encoded,
    TRY_CAST(v_quantity_log AS DOUBLE) AS quantity_log,
    TRY_CAST(v_is_bulk_order AS DOUBLE) AS is_bulk_order,
    TRY_CAST(v_order_month AS DOUBLE) AS order_month,
    TRY_CAST(v_order_dayofweek AS DOUBLE) AS order_dayofweek,
    TRY_CAST(v_order_quarter AS DOUBLE) AS order_quarter,
    TRY_CAST(v_is_month_end AS DOUBLE) AS is_month_end,
    TRY_CAST(v_is_q4 AS DOUBLE) AS is_q4,
    CASE WHEN json_type(v_mode_First_Class) = 'BOOLEAN' THEN (v_mode_First_Class::VARCHAR = 'true')::DOUBLE ELSE TRY_CAST(v_mode_First_Class AS DOUBLE) END AS mode_First_Class,
    CASE WHEN json_type(v_mode_Same_Day) = 'BOOLEAN' THEN (v_mode_Same_Day::VARCHAR = 'true')::DOUBLE ELSE TRY_CAST(v_mode_Same_Day AS DOUBLE) END AS mode_Same_Day,
    CASE WHEN json_type(v_mode_Second_Class) = 'BOOLEAN' THEN (v_mode_Second_Class::VARCHAR = 'true')::DOUBLE ELSE TRY_CAST(v_mode_Second_Class AS DOUBLE) END AS mode_Second_Class,
    CASE WHEN json_type(v_mode_Standard_Class) = 'BOOLEAN' THEN (v_mode_Standard_Class::VARCHAR = 'true')::DOUBLE ELSE TRY_CAST(v_mode_Standard_Class AS DOUBLE) END AS mode_Standard_Class
  FROM checked WHERE len(reasons) = 0
)
SELECT count(*) AS total_shipments,
  count(*) FILTER (WHERE p >= 0.55 AND p < 1.01) AS high_risk_count,
  round_even(avg(round_even(p * 100 * 100, 0) / 100) * 100, 0) / 100 AS average_risk_score
FROM (SELECT 0.5::DOUBLE * supplier_composite_risk + 0.125::DOUBLE * trunc(transport_risk_score) AS p FROM valid) s
