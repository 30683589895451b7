SELECT line_no, shipment_id, len(reasons) = 0 AS accepted, reasons
FROM (
  SELECT l.line_no, l.shipment_id,
    list_filter([
      CASE WHEN l.shipment_id = '' THEN 'empty_key' END,
      CASE WHEN l.line_no > f.first_line THEN 'duplicate_key' END,
      CASE WHEN length(l.shipment_id) > 50 OR length(l.supplier_id) > 50 OR length(l.origin_country) > 100
             OR length(l.destination_country) > 100 OR length(l.product_category) > 100
             OR length(l.status) > 50 OR length(l.transport_mode) > 50 THEN 'text_too_long' END,
      CASE WHEN l.supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'unknown_supplier' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ship_lines l
  JOIN (SELECT shipment_id, min(line_no) AS first_line FROM ship_lines GROUP BY shipment_id) f
    ON l.shipment_id = f.shipment_id
) c
