SELECT status, count(*) AS count,
  ((2 * count(*) * 1000 + (SELECT count(*) FROM shipments)) // (2 * (SELECT count(*) FROM shipments))) / 10.0 AS pct
FROM shipments GROUP BY status
