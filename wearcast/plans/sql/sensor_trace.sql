-- Mean P2 and T50 per training engine and cycle, where present.
WITH c AS (
  SELECT unit_number, time_cycles,
         CASE WHEN isnan(P2) THEN NULL ELSE P2 END AS P2,
         CASE WHEN isnan(T50) THEN NULL ELSE T50 END AS T50
  FROM engine_runs
), m AS (
  SELECT unit_number, time_cycles, avg(P2) AS P2, avg(T50) AS T50 FROM c GROUP BY 1, 2
)
SELECT unit_number, time_cycles, 'P2' AS sensor, P2 AS value FROM m WHERE P2 IS NOT NULL
UNION ALL
SELECT unit_number, time_cycles, 'T50' AS sensor, T50 AS value FROM m WHERE T50 IS NOT NULL
