-- Missing (NULL or NaN) cells per column of both telemetry tables, with the table total.
WITH runs AS (
  UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL OR isnan(COLUMNS(*))) FROM engine_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE missing
), service AS (
  UNPIVOT (SELECT count_if(COLUMNS(* EXCLUDE received_at) IS NULL OR isnan(COLUMNS(* EXCLUDE received_at))),
                  count_if(received_at IS NULL) AS received_at
           FROM service_cycles)
  ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT 'engine_runs' AS table_name, column_name, CAST(missing AS BIGINT) AS missing,
       CAST(sum(missing) OVER () AS BIGINT) AS table_missing FROM runs
UNION ALL
SELECT 'service_cycles', column_name, CAST(missing AS BIGINT), CAST(sum(missing) OVER () AS BIGINT) FROM service
