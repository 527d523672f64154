, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, kind ORDER BY ts DESC, kr DESC, kafka_partition DESC, seq DESC) AS rn
  FROM ledger
), s AS (SELECT item_id, amount FROM ranked WHERE rn = 1 AND kind = 'sale'),
   p AS (SELECT item_id, amount FROM ranked WHERE rn = 1 AND kind = 'purchase')
SELECT s.item_id, s.amount AS latest_revenue, p.amount AS latest_expense, s.amount - p.amount AS profit
FROM s JOIN p ON s.item_id = p.item_id
