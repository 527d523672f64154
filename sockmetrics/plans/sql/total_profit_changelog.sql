, filled AS (
  SELECT
    last_value(CASE WHEN kind = 'sale' THEN amount END IGNORE NULLS) OVER w AS ls,
    last_value(CASE WHEN kind = 'purchase' THEN amount END IGNORE NULLS) OVER w AS lp
  FROM ledger
  WINDOW w AS (PARTITION BY item_id ORDER BY ts, kr, kafka_partition, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT sum(ls - lp) AS total_profit_changelog FROM filled HAVING count(ls - lp) > 0
