SELECT kafka_partition, seq, ts, item_id, amount AS expense FROM ledger WHERE kind = 'purchase'
