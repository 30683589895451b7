SELECT shipment_id, country_risk_score, category_risk_score FROM features
