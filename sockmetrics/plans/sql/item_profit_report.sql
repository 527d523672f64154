, book AS (
  SELECT item_id,
         count(*) FILTER (WHERE kind = 'sale') AS sales,
         count(*) FILTER (WHERE kind = 'purchase') AS purchases,
         coalesce(sum(amount) FILTER (WHERE kind = 'sale'), 0) AS revenue,
         coalesce(sum(amount) FILTER (WHERE kind = 'purchase'), 0) AS expenses
  FROM ledger GROUP BY item_id
), filled AS (
  SELECT item_id, kind, amount,
    last_value(CASE WHEN kind = 'purchase' THEN amount END IGNORE NULLS) OVER (
      PARTITION BY item_id ORDER BY ts, kr, kafka_partition, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lot
  FROM ledger
), lots AS (
  SELECT item_id, sum(amount - lot) AS lot_profit FROM filled
  WHERE kind = 'sale' AND lot IS NOT NULL GROUP BY item_id
), latest AS (
  SELECT item_id,
         arg_max(amount, (ts, kr, kafka_partition, seq)) FILTER (WHERE kind = 'sale')
           - arg_max(amount, (ts, kr, kafka_partition, seq)) FILTER (WHERE kind = 'purchase') AS latest_pair_profit
  FROM ledger GROUP BY item_id
)
SELECT book.item_id, sales, purchases, revenue, expenses, revenue - expenses AS profit, lot_profit, latest_pair_profit
FROM book LEFT JOIN lots USING (item_id) LEFT JOIN latest USING (item_id)
