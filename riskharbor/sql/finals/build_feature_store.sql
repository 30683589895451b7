SELECT * FROM feature_store
