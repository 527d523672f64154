-- The ledger from the raw logs: one row per distinct valid record.
WITH sale_rows AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM sale_events
), purchase_rows AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM purchase_events
), sale_doc AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS doc FROM sale_rows
), purchase_doc AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS doc FROM purchase_rows
), sale_typed AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.pricePerPair') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (json_type(doc, '$.pricePerPair') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(doc, '$.pricePerPair'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN CAST(json_extract_string(doc, '$.pricePerPair') AS DOUBLE) END AS unit_price,
    CASE WHEN json_type(doc, '$.numPairs') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (json_type(doc, '$.numPairs') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(doc, '$.numPairs'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN TRY_CAST(trunc(CAST(json_extract_string(doc, '$.numPairs') AS DOUBLE)) AS INTEGER) END AS quantity,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END AS item_type,
    CASE WHEN json_type(doc, '$.supplierId') = 'VARCHAR' THEN json_extract_string(doc, '$.supplierId') END AS supplier_id,
    CASE WHEN json_type(doc, '$.buyerId') = 'VARCHAR' THEN json_extract_string(doc, '$.buyerId') END AS buyer_id
  FROM sale_doc
), purchase_typed AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.purchasePrice') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (json_type(doc, '$.purchasePrice') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(doc, '$.purchasePrice'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN CAST(json_extract_string(doc, '$.purchasePrice') AS DOUBLE) END AS unit_price,
    CASE WHEN json_type(doc, '$.quantity') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (json_type(doc, '$.quantity') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(doc, '$.quantity'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN TRY_CAST(trunc(CAST(json_extract_string(doc, '$.quantity') AS DOUBLE)) AS INTEGER) END AS quantity,
    CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN json_extract_string(doc, '$.type') END AS item_type,
    CASE WHEN json_type(doc, '$.supplierId') = 'VARCHAR' THEN json_extract_string(doc, '$.supplierId') END AS supplier_id
  FROM purchase_doc
), sales AS (
  SELECT kafka_partition, kafka_offset AS seq, timezone('UTC', ts) AS ts, key AS item_id, item_type,
         supplier_id, buyer_id, unit_price, quantity, unit_price * quantity AS amount
  FROM sale_typed
  WHERE key IS NOT NULL AND json_type(doc) = 'OBJECT'
    AND unit_price IS NOT NULL AND quantity IS NOT NULL AND item_type IS NOT NULL
), purchases AS (
  SELECT kafka_partition, kafka_offset AS seq, timezone('UTC', ts) AS ts, key AS item_id, item_type,
         supplier_id, unit_price, quantity, unit_price * quantity AS amount
  FROM purchase_typed
  WHERE key IS NOT NULL AND json_type(doc) = 'OBJECT'
    AND unit_price IS NOT NULL AND quantity IS NOT NULL AND item_type IS NOT NULL
), ledger AS (
  SELECT 'sale' AS kind, kafka_partition, seq, ts, item_id, item_type, supplier_id, buyer_id,
         unit_price, quantity, amount, 1 AS kr
  FROM sales
  UNION ALL
  SELECT 'purchase' AS kind, kafka_partition, seq, ts, item_id, item_type, supplier_id, NULL AS buyer_id,
         unit_price, quantity, amount, 0 AS kr
  FROM purchases
)
