, run AS (
  SELECT item_type, ts, kr, kafka_partition, seq,
    sum(CASE WHEN kind = 'sale' THEN amount ELSE 0 END) OVER w
      - sum(CASE WHEN kind = 'purchase' THEN amount ELSE 0 END) OVER w AS profit,
    count(CASE WHEN kind = 'sale' THEN 1 END) OVER w AS ns,
    count(CASE WHEN kind = 'purchase' THEN 1 END) OVER w AS np
  FROM ledger
  WINDOW w AS (PARTITION BY item_type ORDER BY ts, kr, kafka_partition, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT item_type, profit FROM run WHERE ns > 0 AND np > 0
ORDER BY profit DESC, ts, kr, kafka_partition, seq LIMIT 1
