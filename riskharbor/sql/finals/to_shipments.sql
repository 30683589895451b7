SELECT line_no, shipment_id, supplier_id, origin_country, destination_country, product_category, quantity,
  scheduled_date, actual_date, delay_days, status, transport_mode
FROM ship_lines
