, logs AS (SELECT 'sale' AS kind, * FROM sale_rows UNION ALL SELECT 'purchase', * FROM purchase_rows)
SELECT topic, count(*) AS records, count(*) - count(ledger.seq) AS rejected, coalesce(sum(amount), 0) AS amount, max(timezone('UTC', logs.ts)) AS latest_ts
FROM logs LEFT JOIN ledger ON logs.kind = ledger.kind AND logs.kafka_partition = ledger.kafka_partition AND logs.kafka_offset = ledger.seq
GROUP BY topic
