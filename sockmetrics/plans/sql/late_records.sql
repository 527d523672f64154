, marked AS (
  SELECT *, date_trunc('hour', ts) AS window_start,
         max(ts) OVER (PARTITION BY kind, kafka_partition ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM ledger
), unused AS (
  SELECT * FROM marked WHERE stream_time IS NULL OR window_start + INTERVAL 1 HOUR > stream_time
)
SELECT kind, kafka_partition, seq, ts, amount, window_start, stream_time,
       (epoch_us(stream_time) - epoch_us(window_start + INTERVAL 1 HOUR)) / 1e6 AS lateness
FROM marked
WHERE stream_time IS NOT NULL AND window_start + INTERVAL 1 HOUR <= stream_time
