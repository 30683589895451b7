SELECT shipment_id, supplier_id, supplier_late_rate, supplier_risk_index, supplier_composite_risk FROM features
