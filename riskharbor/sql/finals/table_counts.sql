SELECT 'suppliers' AS table_name, count(*) AS row_count FROM suppliers
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'demand_signals', count(*) FROM demand_signals
UNION ALL SELECT 'supplier_risk_scores', 0
