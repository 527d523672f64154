-- Continues the ledger: product rows of the catalog records that carry an object payload.
, rows_all AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM catalog_feed
), parsed AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM rows_all
), with_payload AS (
  SELECT kafka_partition, kafka_offset, timezone('UTC', ts) AS ts, json_extract(doc, '$.payload') AS p
  FROM parsed WHERE json_type(doc, '$.payload') = 'OBJECT'
), products AS (
  SELECT kafka_partition, kafka_offset, ts,
    CASE WHEN json_type(p, '$.sockid') = 'NULL' OR json_type(p, '$.sockid') IS NULL THEN ''
         ELSE json_extract_string(p, '$.sockid') END AS sock_id,
    CASE WHEN json_type(p, '$.type') = 'NULL' OR json_type(p, '$.type') IS NULL THEN ''
         ELSE json_extract_string(p, '$.type') END AS item_type,
    coalesce(CASE WHEN json_type(p, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                    OR (json_type(p, '$.price') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(p, '$.price'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
                  THEN CAST(json_extract_string(p, '$.price') AS DOUBLE) END, 0.0) AS price,
    CASE WHEN json_type(p, '$.supplierid') = 'NULL' OR json_type(p, '$.supplierid') IS NULL THEN ''
         ELSE json_extract_string(p, '$.supplierid') END AS supplier_id
  FROM with_payload
)
