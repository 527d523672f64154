, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, kind ORDER BY ts DESC, kr DESC, kafka_partition DESC, seq DESC) AS rn
  FROM ledger
), pairs AS (
  SELECT sum(amount) FILTER (WHERE kind = 'sale') - sum(amount) FILTER (WHERE kind = 'purchase') AS profit
  FROM ranked WHERE rn = 1 GROUP BY item_id
)
SELECT count(profit) AS products, sum(profit) AS total_profit FROM pairs HAVING count(profit) > 0
