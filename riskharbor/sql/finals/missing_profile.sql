SELECT column_name, null_count, round_even(100.0 * null_count / table_rows * 100, 0) / 100 AS null_pct, table_rows, 13 AS table_columns
FROM (
  SELECT (SELECT count(*) FROM enriched) AS table_rows, column_name, null_count FROM (
    UNPIVOT (
      SELECT count(*) FILTER (WHERE shipment_id IS NULL) AS shipment_id,
        count(*) FILTER (WHERE supplier_id IS NULL) AS supplier_id,
        count(*) FILTER (WHERE origin_country IS NULL) AS origin_country,
        count(*) FILTER (WHERE destination_country IS NULL) AS destination_country,
        count(*) FILTER (WHERE product_category IS NULL) AS product_category,
        count(*) FILTER (WHERE quantity IS NULL) AS quantity,
        count(*) FILTER (WHERE scheduled_date IS NULL) AS scheduled_date,
        count(*) FILTER (WHERE actual_date IS NULL) AS actual_date,
        count(*) FILTER (WHERE delay_days IS NULL) AS delay_days,
        count(*) FILTER (WHERE status IS NULL) AS status,
        count(*) FILTER (WHERE transport_mode IS NULL) AS transport_mode,
        count(*) FILTER (WHERE reliability_score IS NULL OR isnan(reliability_score)) AS reliability_score,
        count(*) FILTER (WHERE supplier_country IS NULL) AS supplier_country
      FROM enriched
    ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
  ) u
) x
WHERE null_count > 0
