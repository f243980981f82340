-- Gaussian kernel density of lifespans on 200 points, Scott's bandwidth.
WITH life AS (
  SELECT unit_number, max(time_cycles) AS max_cycle FROM engine_runs GROUP BY unit_number
), s AS (
  SELECT count(*) AS n, stddev_samp(max_cycle) AS sd, min(max_cycle) AS lo, max(max_cycle) AS hi FROM life
), grid AS (
  SELECT unnest(range(0, 200)) AS k, n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0
), pts AS (
  SELECT k, lo + k * (hi - lo) / 199e0 AS x, n, h FROM grid
)
SELECT CAST(k AS INTEGER) AS k, x,
       sum(exp(-pow((x - max_cycle) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((x - max_cycle) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) * n * 10 AS scaled_count
FROM pts, life
GROUP BY k, x, n, h
