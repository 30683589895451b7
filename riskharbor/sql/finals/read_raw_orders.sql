SELECT line_no, order_id, order_item_id, customer_id, customer_segment, market, order_region, order_country,
  order_city, product_name, category_name, department_name, shipping_mode, delivery_status,
  days_for_shipment_scheduled, days_for_shipping_real, late_delivery_risk, sales, order_item_quantity,
  order_profit_per_order, benefit_per_order, order_date, shipping_date, order_status
FROM order_lines
