-- Every distinct invalid record of both logs with the first failure found.
WITH rows_all AS (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, 'sale' AS kind FROM sale_events
  UNION ALL
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, 'purchase' AS kind FROM purchase_events
), parsed AS (
  SELECT *,
    CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS doc,
    CASE WHEN kind = 'sale' THEN 'pricePerPair' ELSE 'purchasePrice' END AS price_name,
    CASE WHEN kind = 'sale' THEN 'numPairs' ELSE 'quantity' END AS count_name
  FROM rows_all
), kinds AS (
  SELECT *,
    json_type(doc, '$.' || price_name) AS pk, json_extract_string(doc, '$.' || price_name) AS pt,
    json_type(doc, '$.' || count_name) AS ck, json_extract_string(doc, '$.' || count_name) AS ct,
    json_type(doc, '$.type') AS tk
  FROM parsed
), typed AS (
  SELECT *,
    CASE WHEN pk IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (pk = 'VARCHAR' AND regexp_full_match(pt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN CAST(pt AS DOUBLE) END AS price,
    CASE WHEN ck IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (ck = 'VARCHAR' AND regexp_full_match(ct, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
         THEN TRY_CAST(trunc(CAST(ct AS DOUBLE)) AS INTEGER) END AS qty
  FROM kinds
)
SELECT topic, kafka_partition, kafka_offset, key, value, ts,
  CASE
    WHEN key IS NULL THEN 'null key'
    WHEN value IS NULL THEN 'null value'
    WHEN doc IS NULL THEN 'value is not valid JSON'
    WHEN json_type(doc) <> 'OBJECT' THEN 'value is not a JSON object'
    WHEN price IS NULL THEN
      CASE WHEN pk IS NULL THEN 'missing field ' || price_name
           WHEN pk = 'NULL' THEN 'field ' || price_name || ' is null'
           ELSE 'field ' || price_name || ' is not a number' END
    WHEN qty IS NULL THEN
      CASE WHEN ck IS NULL THEN 'missing field ' || count_name
           WHEN ck = 'NULL' THEN 'field ' || count_name || ' is null'
           ELSE 'field ' || count_name || ' is not an int-range number' END
    ELSE
      CASE WHEN tk IS NULL THEN 'missing field type'
           WHEN tk = 'NULL' THEN 'field type is null'
           ELSE 'field type is not a string' END
  END AS reason
FROM typed
WHERE key IS NULL OR doc IS NULL OR json_type(doc) <> 'OBJECT' OR price IS NULL OR qty IS NULL OR tk IS DISTINCT FROM 'VARCHAR'
