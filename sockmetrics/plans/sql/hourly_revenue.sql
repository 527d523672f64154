SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       sum(amount) AS revenue, count(*) AS sales
FROM ledger WHERE kind = 'sale' GROUP BY 1, 2
