, units AS (
  SELECT *, sum(quantity) OVER (PARTITION BY item_id, kind ORDER BY ts, kr, kafka_partition, seq) AS last FROM ledger WHERE quantity > 0
), pairs AS (
  SELECT s.item_id, s.kafka_partition AS sale_partition, s.seq AS sale_seq, p.kafka_partition AS purchase_partition, p.seq AS purchase_seq,
    CAST(least(s.last, p.last) - greatest(s.last - s.quantity, p.last - p.quantity) AS BIGINT) AS units, p.unit_price AS paid, s.unit_price AS got
  FROM units s JOIN units p ON s.item_id = p.item_id AND s.kind = 'sale' AND p.kind = 'purchase'
    AND s.last > p.last - p.quantity AND p.last > s.last - s.quantity
)
SELECT * EXCLUDE (paid, got), units * paid AS cost, units * got AS revenue, units * got - units * paid AS profit FROM pairs
