-- Ledger rows whose record was sent before, at a smaller offset.
, sent AS (
  SELECT l.*, r.value
  FROM ledger l JOIN (
    SELECT 'sale' AS kind, kafka_partition, kafka_offset, value FROM sale_rows
    UNION ALL SELECT 'purchase', kafka_partition, kafka_offset, value FROM purchase_rows
  ) r ON r.kind = l.kind AND r.kafka_partition = l.kafka_partition AND r.kafka_offset = l.seq
), firsts AS (
  SELECT *, min(seq) OVER (PARTITION BY kind, kafka_partition, item_id, ts, value) AS first_seq FROM sent
)
SELECT kind, kafka_partition, seq, first_seq, ts, item_id, amount FROM firsts WHERE seq > first_seq
