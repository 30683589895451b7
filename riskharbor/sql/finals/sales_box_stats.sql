SELECT q.*,
  min(s.n_sales) FILTER (WHERE s.n_sales BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  max(s.n_sales) FILTER (WHERE s.n_sales BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE s.n_sales NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT category_name AS product_category, count(*) AS n, quantile_cont(n_sales, 0.25) AS q1,
        quantile_cont(n_sales, 0.5) AS median, quantile_cont(n_sales, 0.75) AS q3
      FROM (SELECT DISTINCT line_no, category_name, n_sales FROM ev WHERE n_sales IS NOT NULL) GROUP BY category_name) q
JOIN (SELECT DISTINCT line_no, category_name, n_sales FROM ev WHERE n_sales IS NOT NULL) s
  ON s.category_name = q.product_category
GROUP BY ALL
