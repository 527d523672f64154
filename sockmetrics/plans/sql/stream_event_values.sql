SELECT CASE WHEN kind = 'sale' THEN 5 ELSE 6 END AS requirement_id, kafka_partition, seq, ts, item_id, amount AS value
FROM ledger
