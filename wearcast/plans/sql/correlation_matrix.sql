-- Pearson correlation of every pair of training columns and the capped label,
-- over the rows where both are present.
WITH labelled AS (
  SELECT *, least(max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles, 120) AS RUL FROM engine_runs
), numbered AS (
  SELECT row_number() OVER () AS rid, CAST(COLUMNS(*) AS DOUBLE) FROM labelled
), cells AS (
  UNPIVOT numbered ON COLUMNS(* EXCLUDE rid) INTO NAME col VALUE v
), present AS (
  SELECT rid, col, v FROM cells WHERE NOT isnan(v)
), pairs AS (
  SELECT a.col AS col_a, b.col AS col_b, corr(a.v, b.v) AS r, count(*) AS n,
         var_samp(a.v) AS va, var_samp(b.v) AS vb
  FROM present a JOIN present b ON a.rid = b.rid
  GROUP BY 1, 2
), names AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'engine_runs' UNION ALL SELECT 'RUL'
), matrix AS (
  SELECT x.column_name AS col_a, y.column_name AS col_b,
         CASE WHEN n IS NULL OR n < 2 OR va = 0 OR vb = 0 OR isnan(r) THEN NULL
              WHEN x.column_name = y.column_name THEN 1e0
              ELSE r END AS corr
  FROM names x CROSS JOIN names y
  LEFT JOIN pairs ON pairs.col_a = x.column_name AND pairs.col_b = y.column_name
)
SELECT col_a, col_b, corr FROM matrix
