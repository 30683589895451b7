SELECT q.status, q.n, q.q1, q.median, q.q3,
  min(s.delay_days) FILTER (WHERE s.delay_days >= q.q1 - 1.5 * (q.q3 - q.q1) AND s.delay_days <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(s.delay_days) FILTER (WHERE s.delay_days >= q.q1 - 1.5 * (q.q3 - q.q1) AND s.delay_days <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE s.delay_days < q.q1 - 1.5 * (q.q3 - q.q1) OR s.delay_days > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT status, count(*) AS n, quantile_cont(delay_days::DOUBLE, 0.25) AS q1, quantile_cont(delay_days::DOUBLE, 0.5) AS median,
        quantile_cont(delay_days::DOUBLE, 0.75) AS q3
      FROM shipments WHERE delay_days IS NOT NULL GROUP BY status) q
JOIN shipments s ON s.status = q.status AND s.delay_days IS NOT NULL
GROUP BY q.status, q.n, q.q1, q.median, q.q3
