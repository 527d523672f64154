, marked AS (
  SELECT *, date_trunc('hour', ts) AS window_start,
         max(ts) OVER (PARTITION BY kind, kafka_partition ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM ledger
), on_time AS (
  SELECT * FROM marked WHERE stream_time IS NULL OR window_start + INTERVAL 1 HOUR > stream_time
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, sum(amount) AS expenses, count(*) AS purchases
FROM on_time WHERE kind = 'purchase' GROUP BY 1, 2
