SELECT shipment_id, order_month, order_dayofweek, order_quarter, is_month_end, is_q4 FROM labelled
