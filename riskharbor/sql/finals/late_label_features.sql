SELECT shipment_id, is_late, is_early, is_on_time, delay_bucket FROM labelled
