, filled AS (
  SELECT *,
    last_value(CASE WHEN kind = 'purchase' THEN unit_price END IGNORE NULLS) OVER (
      PARTITION BY item_id ORDER BY ts, kr, kafka_partition, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS unit_cost
  FROM ledger
)
SELECT kafka_partition, seq, ts, item_id, amount AS revenue, unit_cost, amount - unit_cost * quantity AS profit
FROM filled WHERE kind = 'sale' AND unit_cost IS NOT NULL
