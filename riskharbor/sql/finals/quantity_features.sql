SELECT shipment_id, quantity_log, is_bulk_order FROM features
