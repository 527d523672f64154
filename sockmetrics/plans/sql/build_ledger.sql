SELECT kind, kafka_partition, seq, ts, item_id, item_type, supplier_id, buyer_id, unit_price, quantity, amount
FROM ledger
