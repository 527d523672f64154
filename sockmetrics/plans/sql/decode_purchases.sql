SELECT kafka_partition, seq, ts, item_id, item_type, supplier_id, unit_price, quantity, amount
FROM purchases
