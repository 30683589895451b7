, msgs AS (
  SELECT topic, broker_ts, "offset", msg_key, msg_value, decoded, coalesce(order_id, 'Unknown') AS order_id, coalesce(order_item_id, '') AS order_item_id, coalesce(customer_id, 'Unknown') AS customer_id, coalesce(customer_segment, 'Unknown') AS customer_segment, coalesce(market, 'Unknown') AS market, coalesce(order_region, 'Unknown') AS order_region, coalesce(order_country, 'Unknown') AS order_country, coalesce(order_city, 'Unknown') AS order_city, coalesce(product_name, 'Unknown') AS product_name, coalesce(category_name, 'Unknown') AS category_name, coalesce(department_name, 'Unknown') AS department_name, coalesce(shipping_mode, 'Unknown') AS shipping_mode, coalesce(delivery_status, 'Unknown') AS delivery_status, coalesce(days_scheduled, 0) AS days_scheduled, coalesce(days_actual, 0) AS days_actual, coalesce(delay_days, 0) AS delay_days, coalesce(late_delivery_risk, 0) AS late_delivery_risk, coalesce(sales, 0.0) AS sales, coalesce(order_quantity, 0) AS order_quantity, coalesce(order_profit, 0.0) AS order_profit, coalesce(benefit_per_order, 0.0) AS benefit_per_order, coalesce(order_date, 'Unknown') AS order_date, coalesce(shipping_date, 'Unknown') AS shipping_date, coalesce(event_timestamp, 'Unknown') AS event_timestamp, coalesce(order_status, 'Unknown') AS order_status
  FROM (SELECT topic, broker_ts, "offset", "partition", msg_key, msg_value, decoded,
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
  CASE WHEN CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END THEN msg_value END AS v FROM (SELECT * FROM order_messages UNION ALL BY NAME SELECT * FROM order_corrections)) m) d
), msg_ship AS (
  SELECT topic, broker_ts, "offset", msg_key, msg_value, decoded, order_item_id AS shipment_id,
    'SUP_' || substring(upper(replace(regexp_replace(order_country, '^\s+|\s+$', '', 'g'), ' ', '_')), 1, 20) AS supplier_id,
    regexp_replace(order_country, '^\s+|\s+$', '', 'g') AS origin_country, market AS destination_country, category_name AS product_category,
    order_quantity AS quantity,
    CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M')::DATE END AS scheduled_date,
    CASE WHEN regexp_full_match(regexp_replace(shipping_date, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(regexp_replace(shipping_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M')::DATE END AS actual_date,
    delay_days, delivery_status AS status, shipping_mode AS transport_mode, order_region AS region,
    CASE WHEN regexp_matches(event_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]') THEN try_cast(event_timestamp AS TIMESTAMP) END AS produced_at
  FROM msgs
), msg_checked AS (
  SELECT *, CASE WHEN NOT decoded THEN 'malformed' WHEN shipment_id = '' THEN 'missing_item_id'
    WHEN length(shipment_id) > 50 OR length(supplier_id) > 50 OR length(origin_country) > 100 OR length(destination_country) > 100
      OR length(product_category) > 100 OR length(region) > 100 OR length(status) > 50 OR length(transport_mode) > 50 THEN 'text_too_long'
    WHEN supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'unknown_supplier' END AS reason
  FROM msg_ship
)
SELECT shipment_id, topic, "offset", supplier_id, origin_country, destination_country, product_category, quantity, scheduled_date,
  actual_date, delay_days, status, transport_mode
FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY produced_at DESC NULLS LAST, broker_ts, topic, "offset") AS rn
      FROM msg_checked WHERE reason IS NULL) v
WHERE rn = 1
