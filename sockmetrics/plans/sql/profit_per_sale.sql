, filled AS (
  SELECT *,
    last_value(CASE WHEN kind = 'purchase' THEN amount END IGNORE NULLS) OVER (
      PARTITION BY item_id ORDER BY ts, kr, kafka_partition, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lot_expense
  FROM ledger
)
SELECT kafka_partition, seq, ts, item_id, amount AS revenue, lot_expense, amount - lot_expense AS profit
FROM filled WHERE kind = 'sale' AND lot_expense IS NOT NULL
