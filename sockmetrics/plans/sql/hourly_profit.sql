, r AS (SELECT date_trunc('hour', ts) AS h, sum(amount) AS revenue FROM ledger WHERE kind = 'sale' GROUP BY 1),
  e AS (SELECT date_trunc('hour', ts) AS h, sum(amount) AS expenses FROM ledger WHERE kind = 'purchase' GROUP BY 1)
SELECT r.h AS window_start, r.h + INTERVAL 1 HOUR AS window_end, revenue, expenses, revenue - expenses AS profit
FROM r JOIN e ON r.h = e.h
