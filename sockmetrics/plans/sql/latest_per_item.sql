SELECT item_id, kind,
       arg_max(kafka_partition, (ts, kr, kafka_partition, seq)) AS kafka_partition,
       arg_max(seq, (ts, kr, kafka_partition, seq)) AS seq,
       arg_max(ts, (ts, kr, kafka_partition, seq)) AS ts,
       arg_max(item_type, (ts, kr, kafka_partition, seq)) AS item_type,
       arg_max(unit_price, (ts, kr, kafka_partition, seq)) AS unit_price,
       arg_max(quantity, (ts, kr, kafka_partition, seq)) AS quantity,
       arg_max(amount, (ts, kr, kafka_partition, seq)) AS amount
FROM ledger GROUP BY item_id, kind
