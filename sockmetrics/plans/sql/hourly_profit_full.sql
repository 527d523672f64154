, r AS (SELECT date_trunc('hour', ts) AS h, sum(amount) AS revenue FROM ledger WHERE kind = 'sale' GROUP BY 1),
  e AS (SELECT date_trunc('hour', ts) AS h, sum(amount) AS expenses FROM ledger WHERE kind = 'purchase' GROUP BY 1)
SELECT coalesce(r.h, e.h) AS window_start, coalesce(r.h, e.h) + INTERVAL 1 HOUR AS window_end,
       coalesce(revenue, 0) AS revenue, coalesce(expenses, 0) AS expenses,
       coalesce(revenue, 0) - coalesce(expenses, 0) AS profit
FROM r FULL OUTER JOIN e ON r.h = e.h
