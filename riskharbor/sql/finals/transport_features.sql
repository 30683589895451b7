SELECT shipment_id, transport_risk_score, "mode_First_Class", "mode_Same_Day", "mode_Second_Class", "mode_Standard_Class"
FROM labelled
