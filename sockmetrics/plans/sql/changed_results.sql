, lots AS (
  SELECT *,
    last_value(CASE WHEN kind = 'purchase' THEN amount END IGNORE NULLS) OVER (
      PARTITION BY item_id ORDER BY ts, kr, kafka_partition, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lot
  FROM ledger
), types AS (
  SELECT item_type,
         count(*) FILTER (WHERE kind = 'sale') AS ns, count(*) FILTER (WHERE kind = 'purchase') AS np,
         sum(amount) FILTER (WHERE kind = 'sale') AS rev, sum(amount) FILTER (WHERE kind = 'purchase') AS exp
  FROM ledger GROUP BY item_type
), hours AS (
  SELECT date_trunc('hour', ts) AS h,
         count(*) FILTER (WHERE kind = 'sale') AS ns, count(*) FILTER (WHERE kind = 'purchase') AS np,
         sum(amount) FILTER (WHERE kind = 'sale') AS rev, sum(amount) FILTER (WHERE kind = 'purchase') AS exp
  FROM ledger GROUP BY 1
), numeric_feed AS (
  SELECT 5 AS requirement_id, item_id AS result_key, amount AS value, ts, kafka_partition, seq FROM ledger WHERE kind = 'sale'
  UNION ALL SELECT 6, item_id, amount, ts, kafka_partition, seq FROM ledger WHERE kind = 'purchase'
  UNION ALL SELECT 7, item_id, amount - lot, ts, kafka_partition, seq FROM lots WHERE kind = 'sale' AND lot IS NOT NULL
  UNION ALL SELECT 8, 'total', sum(rev), NULL, NULL, NULL FROM types HAVING sum(ns) > 0
  UNION ALL SELECT 9, 'total', sum(exp), NULL, NULL, NULL FROM types HAVING sum(np) > 0
  UNION ALL SELECT 10, 'total', coalesce(sum(rev), 0) - coalesce(sum(exp), 0), NULL, NULL, NULL FROM types HAVING sum(ns) + sum(np) > 0
  UNION ALL SELECT 11, item_type, exp / np, NULL, NULL, NULL FROM types WHERE np > 0
  UNION ALL SELECT 12, 'total', sum(exp) / sum(np), NULL, NULL, NULL FROM types HAVING sum(np) > 0
  UNION ALL SELECT 14, strftime(h, '%Y-%m-%dT%H:00:00Z'), rev, NULL, NULL, NULL FROM hours WHERE ns > 0
  UNION ALL SELECT 15, strftime(h, '%Y-%m-%dT%H:00:00Z'), exp, NULL, NULL, NULL FROM hours WHERE np > 0
  UNION ALL SELECT 16, strftime(h, '%Y-%m-%dT%H:00:00Z'), rev - exp, NULL, NULL, NULL FROM hours WHERE ns > 0 AND np > 0
), formatted AS (
  SELECT requirement_id, result_key, value,
    CASE WHEN value < 0 AND NOT starts_with(t, '-') THEN '-' || t ELSE t END AS result,
    ts, kafka_partition, seq
  FROM (SELECT *, CAST(CAST(round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(38,2)) AS VARCHAR) AS t
        FROM numeric_feed)
), feed AS (
  SELECT * FROM formatted
  UNION ALL
  SELECT * FROM (
    SELECT 13 AS requirement_id, 'maxProfit' AS result_key, CAST(NULL AS DOUBLE) AS value, item_type AS result,
           CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS INTEGER) AS kafka_partition, CAST(NULL AS BIGINT) AS seq
    FROM types WHERE ns > 0 AND np > 0 ORDER BY rev - exp DESC, item_type LIMIT 1)
), latest AS (
  SELECT requirement_id, result_key, arg_max(result, (ts, kafka_partition, seq)) AS result FROM feed GROUP BY requirement_id, result_key
), held AS (
  SELECT requirement_id, result_key, count(*) AS n, first(result ORDER BY updated_at DESC, result DESC NULLS LAST) AS old_result
  FROM metric_results WHERE result_key IS NOT NULL GROUP BY requirement_id, result_key
)
SELECT requirement_id, result_key, old_result, result FROM latest LEFT JOIN held USING (requirement_id, result_key)
WHERE n IS NULL OR n > 1 OR old_result IS DISTINCT FROM result
