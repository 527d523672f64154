, run AS (
  SELECT kind, kafka_partition, seq, ts,
    coalesce(sum(CASE WHEN kind = 'sale' THEN amount END) OVER w, 0) AS revenue,
    coalesce(sum(CASE WHEN kind = 'purchase' THEN amount END) OVER w, 0) AS expenses,
    count(CASE WHEN kind = 'purchase' THEN 1 END) OVER w AS purchase_count
  FROM ledger
  WINDOW w AS (ORDER BY ts, kr, kafka_partition, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT kind, kafka_partition, seq, ts, revenue, expenses, revenue - expenses AS profit, purchase_count,
       CASE WHEN purchase_count > 0 THEN expenses / purchase_count END AS avg_purchase
FROM run
