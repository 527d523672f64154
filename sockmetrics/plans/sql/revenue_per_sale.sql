SELECT kafka_partition, seq, ts, item_id, amount AS revenue FROM ledger WHERE kind = 'sale'
