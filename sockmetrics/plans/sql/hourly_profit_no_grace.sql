, marked AS (
  SELECT *, date_trunc('hour', ts) AS window_start,
         max(ts) OVER (PARTITION BY kind, kafka_partition ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM ledger
), on_time AS (
  SELECT * FROM marked WHERE stream_time IS NULL OR window_start + INTERVAL 1 HOUR > stream_time
)
, r AS (SELECT window_start AS h, sum(amount) AS revenue FROM on_time WHERE kind = 'sale' GROUP BY 1),
  e AS (SELECT window_start AS h, sum(amount) AS expenses FROM on_time WHERE kind = 'purchase' GROUP BY 1)
SELECT r.h AS window_start, r.h + INTERVAL 1 HOUR AS window_end, revenue, expenses, revenue - expenses AS profit
FROM r JOIN e ON r.h = e.h
