SELECT shipment_id, supplier_id, origin_country, destination_country, product_category, quantity,
  scheduled_date, actual_date, delay_days, status, transport_mode, 'existing' AS source
FROM shipment_history
UNION ALL
SELECT shipment_id, supplier_id, origin_country, destination_country, product_category, quantity,
  scheduled_date, actual_date, delay_days, status, transport_mode, 'new' AS source
FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY line_no) AS rn FROM ship_lines) c
WHERE rn = 1 AND shipment_id NOT IN (SELECT shipment_id FROM shipment_history)
