-- Engines per 10-cycle lifespan bin from the shortest life; the last bin is closed.
WITH life AS (
  SELECT unit_number, max(time_cycles) AS max_cycle FROM engine_runs GROUP BY unit_number
), bounds AS (
  SELECT min(max_cycle) AS lo, max(max_cycle) AS hi,
         CAST(greatest(1, ceil((max(max_cycle) - min(max_cycle)) / 10e0)) AS BIGINT) AS nb
  FROM life
), bins AS (
  SELECT unnest(range(0, nb)) AS bin_index FROM bounds
), counts AS (
  SELECT CAST(least(floor((max_cycle - lo) / 10e0), nb - 1) AS BIGINT) AS bin_index, count(*) AS n
  FROM life, bounds GROUP BY 1
)
SELECT bins.bin_index, lo + bins.bin_index * 10 AS bin_start, lo + (bins.bin_index + 1) * 10 AS bin_end,
       coalesce(n, 0) AS n_units
FROM bins LEFT JOIN counts ON bins.bin_index = counts.bin_index, bounds
