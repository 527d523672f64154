WITH landed AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS n FROM (
    SELECT topic, kafka_partition, kafka_offset FROM sale_events UNION ALL
    SELECT topic, kafka_partition, kafka_offset FROM purchase_events UNION ALL
    SELECT topic, kafka_partition, kafka_offset FROM catalog_feed) GROUP BY ALL
), runs AS (
  SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset, CAST(sum(n - 1) AS BIGINT) AS copies
  FROM (SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run FROM landed)
  GROUP BY topic, kafka_partition, run
)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY first_offset) - 1 AS missing_before FROM runs
