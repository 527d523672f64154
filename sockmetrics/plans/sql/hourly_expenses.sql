SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       sum(amount) AS expenses, count(*) AS purchases
FROM ledger WHERE kind = 'purchase' GROUP BY 1, 2
