-- standalone
SELECT arrival_date, count(*) AS messages, count(*) FILTER (WHERE decoded) AS decoded,
  count(*) FILTER (WHERE lag_hours > 1.0) AS late_messages,
  round_even(max(lag_hours) * 100, 0) / 100 AS max_lag_hours
FROM (
  SELECT (broker_tz AT TIME ZONE 'UTC')::DATE AS arrival_date, decoded,
    (epoch_us(broker_tz) - epoch_us(TRY_CAST(event_timestamp AS TIMESTAMP))) / 3600000000.0 AS lag_hours
  FROM (SELECT d.*, m.broker_ts AS broker_tz FROM (SELECT "offset", "partition", msg_key, (broker_ts AT TIME ZONE 'UTC') AS broker_ts, decoded,
  CASE WHEN json_type(v, '$."order_id"') = 'VARCHAR' THEN json_extract_string(v, '$."order_id"') END AS order_id,
  CASE WHEN json_type(v, '$."order_item_id"') = 'VARCHAR' THEN json_extract_string(v, '$."order_item_id"') END AS order_item_id,
  CASE WHEN json_type(v, '$."customer_id"') = 'VARCHAR' THEN json_extract_string(v, '$."customer_id"') END AS customer_id,
  CASE WHEN json_type(v, '$."customer_segment"') = 'VARCHAR' THEN json_extract_string(v, '$."customer_segment"') END AS customer_segment,
  CASE WHEN json_type(v, '$."market"') = 'VARCHAR' THEN json_extract_string(v, '$."market"') END AS market,
  CASE WHEN json_type(v, '$."order_region"') = 'VARCHAR' THEN json_extract_string(v, '$."order_region"') END AS order_region,
  CASE WHEN json_type(v, '$."order_country"') = 'VARCHAR' THEN json_extract_string(v, '$."order_country"') END AS order_country,
  CASE WHEN json_type(v, '$."order_city"') = 'VARCHAR' THEN json_extract_string(v, '$."order_city"') END AS order_city,
  CASE WHEN json_type(v, '$."product_name"') = 'VARCHAR' THEN json_extract_string(v, '$."product_name"') END AS product_name,
  CASE WHEN json_type(v, '$."category_name"') = 'VARCHAR' THEN json_extract_string(v, '$."category_name"') END AS category_name,
  CASE WHEN json_type(v, '$."department_name"') = 'VARCHAR' THEN json_extract_string(v, '$."department_name"') END AS department_name,
  CASE WHEN json_type(v, '$."shipping_mode"') = 'VARCHAR' THEN json_extract_string(v, '$."shipping_mode"') END AS shipping_mode,
  CASE WHEN json_type(v, '$."delivery_status"') = 'VARCHAR' THEN json_extract_string(v, '$."delivery_status"') END AS delivery_status,
  CASE WHEN json_type(v, '$."days_scheduled"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$."days_scheduled"') AS INTEGER) WHEN json_type(v, '$."days_scheduled"') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$."days_scheduled"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(v, '$."days_scheduled"') AS INTEGER) END AS days_scheduled,
  CASE WHEN json_type(v, '$."days_actual"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$."days_actual"') AS INTEGER) WHEN json_type(v, '$."days_actual"') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$."days_actual"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(v, '$."days_actual"') AS INTEGER) END AS days_actual,
  CASE WHEN json_type(v, '$."delay_days"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$."delay_days"') AS INTEGER) WHEN json_type(v, '$."delay_days"') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$."delay_days"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(v, '$."delay_days"') AS INTEGER) END AS delay_days,
  CASE WHEN json_type(v, '$."late_delivery_risk"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$."late_delivery_risk"') AS INTEGER) WHEN json_type(v, '$."late_delivery_risk"') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$."late_delivery_risk"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(v, '$."late_delivery_risk"') AS INTEGER) END AS late_delivery_risk,
  CASE WHEN json_type(v, '$."sales"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(v, '$."sales"') AS DOUBLE) END AS sales,
  CASE WHEN json_type(v, '$."order_quantity"') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$."order_quantity"') AS INTEGER) WHEN json_type(v, '$."order_quantity"') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$."order_quantity"'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(v, '$."order_quantity"') AS INTEGER) END AS order_quantity,
  CASE WHEN json_type(v, '$."order_profit"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(v, '$."order_profit"') AS DOUBLE) END AS order_profit,
  CASE WHEN json_type(v, '$."benefit_per_order"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(v, '$."benefit_per_order"') AS DOUBLE) END AS benefit_per_order,
  CASE WHEN json_type(v, '$."order_date"') = 'VARCHAR' THEN json_extract_string(v, '$."order_date"') END AS order_date,
  CASE WHEN json_type(v, '$."shipping_date"') = 'VARCHAR' THEN json_extract_string(v, '$."shipping_date"') END AS shipping_date,
  CASE WHEN json_type(v, '$."event_timestamp"') = 'VARCHAR' THEN json_extract_string(v, '$."event_timestamp"') END AS event_timestamp,
  CASE WHEN json_type(v, '$."order_status"') = 'VARCHAR' THEN json_extract_string(v, '$."order_status"') END AS order_status
FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS decoded,
  CASE WHEN CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END THEN msg_value END AS v FROM order_messages) m) d JOIN order_messages m USING ("offset")) x
) y
GROUP BY arrival_date
