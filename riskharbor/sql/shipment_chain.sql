-- DuckDB statement of the batch chain over the order_lines export: cleaned
-- events, suppliers, the bulk load and the feature store.  Written
-- independently of the Spark code, as a check of its results.  Each query's
-- statement is this chain followed by its own final SELECT.
WITH
ev AS (
  SELECT
    line_no,
    CASE WHEN order_id IS NULL OR order_id IN ('', 'nan') THEN '' ELSE order_id END AS order_id,
    CASE WHEN order_item_id IS NULL OR order_item_id IN ('', 'nan') THEN '' ELSE order_item_id END AS order_item_id,
    CASE WHEN customer_id IS NULL OR customer_id IN ('', 'nan') THEN '' ELSE customer_id END AS customer_id,
    CASE WHEN customer_segment IS NULL OR customer_segment IN ('', 'nan') THEN 'Unknown' ELSE customer_segment END AS customer_segment,
    CASE WHEN market IS NULL OR market IN ('', 'nan') THEN 'Unknown' ELSE market END AS market,
    CASE WHEN order_region IS NULL OR order_region IN ('', 'nan') THEN 'Unknown' ELSE order_region END AS order_region,
    CASE WHEN order_country IS NULL OR order_country IN ('', 'nan') THEN 'Unknown' ELSE order_country END AS order_country,
    CASE WHEN order_city IS NULL OR order_city IN ('', 'nan') THEN 'Unknown' ELSE order_city END AS order_city,
    CASE WHEN product_name IS NULL OR product_name IN ('', 'nan') THEN 'Unknown' ELSE product_name END AS product_name,
    CASE WHEN category_name IS NULL OR category_name IN ('', 'nan') THEN 'Unknown' ELSE category_name END AS category_name,
    CASE WHEN department_name IS NULL OR department_name IN ('', 'nan') THEN 'Unknown' ELSE department_name END AS department_name,
    CASE WHEN shipping_mode IS NULL OR shipping_mode IN ('', 'nan') THEN 'Unknown' ELSE shipping_mode END AS shipping_mode,
    CASE WHEN delivery_status IS NULL OR delivery_status IN ('', 'nan') THEN 'Unknown' ELSE delivery_status END AS delivery_status,
    n_sched, n_real, n_late, n_sales, n_qty, n_profit, n_benefit,
    CASE WHEN order_date IS NULL OR order_date IN ('', 'nan') THEN '' ELSE order_date END AS order_date,
    CASE WHEN shipping_date IS NULL OR shipping_date IN ('', 'nan') THEN '' ELSE shipping_date END AS shipping_date,
    CASE WHEN order_status IS NULL OR order_status IN ('', 'nan') THEN 'Unknown' ELSE order_status END AS order_status
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(regexp_replace(days_for_shipment_scheduled, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(days_for_shipment_scheduled, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_sched,
      CASE WHEN regexp_full_match(regexp_replace(days_for_shipping_real, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(days_for_shipping_real, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_real,
      CASE WHEN regexp_full_match(regexp_replace(late_delivery_risk, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(late_delivery_risk, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_late,
      CASE WHEN regexp_full_match(regexp_replace(sales, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(sales, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_sales,
      CASE WHEN regexp_full_match(regexp_replace(order_item_quantity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(order_item_quantity, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_qty,
      CASE WHEN regexp_full_match(regexp_replace(order_profit_per_order, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(order_profit_per_order, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_profit,
      CASE WHEN regexp_full_match(regexp_replace(benefit_per_order, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(regexp_replace(benefit_per_order, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_benefit
    FROM order_lines
  ) r
),
events AS (
  SELECT
    line_no, order_id, order_item_id, customer_id, customer_segment, market, order_region, order_country,
    order_city, product_name, category_name, department_name, shipping_mode, delivery_status,
    CASE WHEN n_sched > -2147483649 AND n_sched < 2147483648 THEN trunc(n_sched)::INTEGER ELSE 0 END AS days_scheduled,
    CASE WHEN n_real > -2147483649 AND n_real < 2147483648 THEN trunc(n_real)::INTEGER ELSE 0 END AS days_actual,
    (CASE WHEN n_real > -2147483649 AND n_real < 2147483648 THEN trunc(n_real)::INTEGER ELSE 0 END)
      - (CASE WHEN n_sched > -2147483649 AND n_sched < 2147483648 THEN trunc(n_sched)::INTEGER ELSE 0 END) AS delay_days,
    CASE WHEN n_late > -2147483649 AND n_late < 2147483648 THEN trunc(n_late)::INTEGER ELSE 0 END AS late_delivery_risk,
    coalesce(n_sales, 0.0) AS sales,
    CASE WHEN n_qty > -2147483649 AND n_qty < 2147483648 THEN trunc(n_qty)::INTEGER ELSE 0 END AS order_quantity,
    coalesce(n_profit, 0.0) AS order_profit,
    coalesce(n_benefit, 0.0) AS benefit_per_order,
    order_date, shipping_date, order_status
  FROM ev
),
ship_lines AS (
  SELECT
    line_no,
    order_item_id AS shipment_id,
    'SUP_' || substring(upper(replace(origin, ' ', '_')), 1, 20) AS supplier_id,
    origin AS origin_country,
    market AS destination_country,
    category_name AS product_category,
    order_quantity AS quantity,
    CASE WHEN regexp_full_match(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M')::DATE END AS scheduled_date,
    CASE WHEN regexp_full_match(regexp_replace(shipping_date, '^\s+|\s+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
         THEN try_strptime(regexp_replace(shipping_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M')::DATE END AS actual_date,
    delay_days,
    delivery_status AS status,
    shipping_mode AS transport_mode,
    order_region AS region,
    order_quantity AS demand_quantity
  FROM (SELECT *, regexp_replace(order_country, '^\s+|\s+$', '', 'g') AS origin FROM events) e
),
country_rel AS (
  SELECT country, round_even((1 - sum(late) / count(*)) * 10000, 0) / 10000 AS reliability_score
  FROM (
    SELECT regexp_replace(order_country, '^\s+|\s+$', '', 'g') AS country,
      CASE WHEN n_late > -2147483649 AND n_late < 2147483648 THEN trunc(n_late)::INTEGER ELSE 0 END AS late
    FROM (SELECT order_country,
            CASE WHEN regexp_full_match(regexp_replace(late_delivery_risk, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(regexp_replace(late_delivery_risk, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_late
          FROM order_lines
          WHERE order_country IS NOT NULL AND order_country NOT IN ('', 'nan')) x
  ) y
  GROUP BY country
),
suppliers AS (
  SELECT supplier_id, country || ' Supply Node' AS supplier_name, country, 'Global' AS region,
         'Mixed' AS category, reliability_score
  FROM (
    SELECT 'SUP_' || substring(upper(replace(country, ' ', '_')), 1, 20) AS supplier_id, country, reliability_score,
           row_number() OVER (PARTITION BY 'SUP_' || substring(upper(replace(country, ' ', '_')), 1, 20) ORDER BY country) AS rn
    FROM country_rel
  ) z
  WHERE rn = 1
),
accepted AS (
  SELECT l.*
  FROM ship_lines l
  WHERE l.supplier_id IN (SELECT supplier_id FROM suppliers)
    AND coalesce(length(l.shipment_id) <= 50, true) AND coalesce(length(l.supplier_id) <= 50, true)
    AND coalesce(length(l.origin_country) <= 100, true) AND coalesce(length(l.destination_country) <= 100, true)
    AND coalesce(length(l.product_category) <= 100, true) AND coalesce(length(l.region) <= 100, true)
    AND coalesce(length(l.status) <= 50, true) AND coalesce(length(l.transport_mode) <= 50, true)
),
shipments AS (
  SELECT shipment_id, supplier_id, origin_country, destination_country, product_category, quantity,
         scheduled_date, actual_date, delay_days, status, transport_mode
  FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY line_no) AS rn FROM accepted) a
  WHERE rn = 1
),
demand_signals AS (
  SELECT line_no, product_category, region, demand_quantity, scheduled_date AS signal_date FROM accepted
),
enriched AS (
  SELECT s.*, p.reliability_score, p.country AS supplier_country
  FROM shipments s LEFT JOIN suppliers p ON s.supplier_id = p.supplier_id
),
labelled AS (
  SELECT e.*,
    CASE WHEN status = 'Late delivery' THEN 1 ELSE 0 END AS is_late,
    CASE WHEN delay_days < 0 THEN 1 ELSE 0 END AS is_early,
    CASE WHEN delay_days = 0 THEN 1 ELSE 0 END AS is_on_time,
    CASE WHEN delay_days IS NULL THEN NULL WHEN delay_days <= -1 THEN 0 WHEN delay_days = 0 THEN 1
         WHEN delay_days = 1 THEN 2 WHEN delay_days <= 3 THEN 3 ELSE 4 END AS delay_bucket,
    CASE transport_mode WHEN 'Standard Class' THEN 1 WHEN 'Same Day' THEN 2 WHEN 'Second Class' THEN 3
         WHEN 'First Class' THEN 4 ELSE 2 END AS transport_risk_score,
    CASE WHEN transport_mode = 'First Class' THEN 1 ELSE 0 END AS "mode_First_Class",
    CASE WHEN transport_mode = 'Same Day' THEN 1 ELSE 0 END AS "mode_Same_Day",
    CASE WHEN transport_mode = 'Second Class' THEN 1 ELSE 0 END AS "mode_Second_Class",
    CASE WHEN transport_mode = 'Standard Class' THEN 1 ELSE 0 END AS "mode_Standard_Class",
    month(scheduled_date) AS order_month,
    isodow(scheduled_date) - 1 AS order_dayofweek,
    quarter(scheduled_date) AS order_quarter,
    CASE WHEN day(scheduled_date) >= 25 THEN 1 ELSE 0 END AS is_month_end,
    CASE WHEN quarter(scheduled_date) = 4 THEN 1 ELSE 0 END AS is_q4
  FROM enriched e
),
sup_stats AS (
  SELECT supplier_id, sum(is_late) / count(*) AS supplier_late_rate,
    round_even(((count(*) * (sum(is_late) / count(*)) + 50 * 0.548::DOUBLE) / (count(*) + 50)) * 10000, 0) / 10000 AS supplier_risk_index
  FROM labelled WHERE supplier_id IS NOT NULL GROUP BY supplier_id
),
cty_stats AS (
  SELECT origin_country,
    round_even(((count(*) * (sum(is_late) / count(*)) + 50 * 0.548::DOUBLE) / (count(*) + 50)) * 10000, 0) / 10000 AS country_risk_score
  FROM labelled WHERE origin_country IS NOT NULL GROUP BY origin_country
),
cat_stats AS (
  SELECT product_category,
    round_even(((count(*) * (sum(is_late) / count(*)) + 50 * 0.548::DOUBLE) / (count(*) + 50)) * 10000, 0) / 10000 AS category_risk_score,
    (row_number() OVER (ORDER BY min(shipment_id), product_category) - 1)::INTEGER AS category_encoded
  FROM labelled WHERE product_category IS NOT NULL GROUP BY product_category
),
bulk AS (
  SELECT quantile_cont(quantity::DOUBLE, 0.75) AS t FROM shipments
),
features AS (
  SELECT l.*, ss.supplier_late_rate, ss.supplier_risk_index,
    round_even((0.6::DOUBLE * ss.supplier_risk_index + 0.4::DOUBLE * (1 - l.reliability_score)) * 10000, 0) / 10000 AS supplier_composite_risk,
    cs.country_risk_score, ks.category_risk_score,
    CASE WHEN l.product_category IS NULL THEN -1 ELSE ks.category_encoded END AS category_encoded,
    ln(1 + l.quantity::DOUBLE) AS quantity_log,
    CASE WHEN l.quantity > (SELECT t FROM bulk) THEN 1 ELSE 0 END AS is_bulk_order
  FROM labelled l
  LEFT JOIN sup_stats ss ON l.supplier_id = ss.supplier_id
  LEFT JOIN cty_stats cs ON l.origin_country = cs.origin_country
  LEFT JOIN cat_stats ks ON l.product_category = ks.product_category
),
feature_store AS (
  SELECT shipment_id, supplier_id, origin_country, destination_country, transport_mode, reliability_score,
    is_late, is_early, is_on_time, delay_bucket, transport_risk_score,
    "mode_First_Class", "mode_Same_Day", "mode_Second_Class", "mode_Standard_Class",
    supplier_late_rate, supplier_risk_index, supplier_composite_risk, country_risk_score, category_risk_score,
    category_encoded, quantity_log, is_bulk_order, order_month, order_dayofweek, order_quarter, is_month_end, is_q4
  FROM features
)
