SELECT shipment_id, supplier_id, origin_country, destination_country, product_category, quantity,
  scheduled_date, actual_date, delay_days, status, transport_mode, created_at
FROM shipment_history h
WHERE (h.supplier_id IS NULL OR h.supplier_id IN (SELECT supplier_id FROM supplier_registry))
  AND coalesce(length(shipment_id) <= 50, true) AND coalesce(length(supplier_id) <= 50, true)
  AND coalesce(length(origin_country) <= 100, true) AND coalesce(length(destination_country) <= 100, true)
  AND coalesce(length(product_category) <= 100, true) AND coalesce(length(status) <= 50, true)
  AND coalesce(length(transport_mode) <= 50, true)
