-- Rows, distinct rows, engines, readings, conflicting readings and incomplete rows per table.
WITH engine_runs AS (
  SELECT *, setting_1 IS NULL OR isnan(setting_1) OR setting_2 IS NULL OR isnan(setting_2) OR setting_3 IS NULL OR isnan(setting_3) OR T2 IS NULL OR isnan(T2)
            OR T24 IS NULL OR isnan(T24) OR T30 IS NULL OR isnan(T30) OR T50 IS NULL OR isnan(T50) OR P2 IS NULL OR isnan(P2)
            OR P15 IS NULL OR isnan(P15) OR P30 IS NULL OR isnan(P30) OR Nf IS NULL OR isnan(Nf) OR Nc IS NULL OR isnan(Nc)
            OR epr IS NULL OR isnan(epr) OR Ps30 IS NULL OR isnan(Ps30) OR phi IS NULL OR isnan(phi) OR NRf IS NULL OR isnan(NRf)
            OR NRc IS NULL OR isnan(NRc) OR BPR IS NULL OR isnan(BPR) OR farB IS NULL OR isnan(farB) OR htBleed IS NULL OR isnan(htBleed)
            OR Nf_dmd IS NULL OR isnan(Nf_dmd) OR PCNfR_dmd IS NULL OR isnan(PCNfR_dmd) OR W31 IS NULL OR isnan(W31) OR W32 IS NULL OR isnan(W32) AS missing_cell
  FROM engine_runs
), service_cycles AS (
  SELECT *, setting_1 IS NULL OR isnan(setting_1) OR setting_2 IS NULL OR isnan(setting_2) OR setting_3 IS NULL OR isnan(setting_3) OR T2 IS NULL OR isnan(T2)
            OR T24 IS NULL OR isnan(T24) OR T30 IS NULL OR isnan(T30) OR T50 IS NULL OR isnan(T50) OR P2 IS NULL OR isnan(P2)
            OR P15 IS NULL OR isnan(P15) OR P30 IS NULL OR isnan(P30) OR Nf IS NULL OR isnan(Nf) OR Nc IS NULL OR isnan(Nc)
            OR epr IS NULL OR isnan(epr) OR Ps30 IS NULL OR isnan(Ps30) OR phi IS NULL OR isnan(phi) OR NRf IS NULL OR isnan(NRf)
            OR NRc IS NULL OR isnan(NRc) OR BPR IS NULL OR isnan(BPR) OR farB IS NULL OR isnan(farB) OR htBleed IS NULL OR isnan(htBleed)
            OR Nf_dmd IS NULL OR isnan(Nf_dmd) OR PCNfR_dmd IS NULL OR isnan(PCNfR_dmd) OR W31 IS NULL OR isnan(W31) OR W32 IS NULL OR isnan(W32) AS missing_cell
  FROM service_cycles
), r AS (
  SELECT unit_number, time_cycles, COLUMNS(* EXCLUDE (unit_number, time_cycles, missing_cell)), count(*) AS n
  FROM engine_runs GROUP BY ALL
), rk AS (
  SELECT unit_number, time_cycles, count(*) AS versions FROM r GROUP BY ALL
), s AS (
  SELECT unit_number, time_cycles, COLUMNS(* EXCLUDE (unit_number, time_cycles, received_at, missing_cell)), count(*) AS n
  FROM service_cycles GROUP BY ALL
), sk AS (
  SELECT unit_number, time_cycles, count(*) AS versions FROM s GROUP BY ALL
)
SELECT 'engine_runs' AS table_name,
       (SELECT count(*) FROM engine_runs) AS n_rows,
       (SELECT count(*) FROM r) AS n_distinct_rows,
       (SELECT count(DISTINCT unit_number) FROM engine_runs) AS n_units,
       (SELECT count(*) FROM rk) AS n_keys,
       (SELECT count(*) FROM rk WHERE versions >= 2) AS conflicting_keys,
       (SELECT count(*) FROM engine_runs WHERE missing_cell) AS rows_with_missing
UNION ALL
SELECT 'service_cycles',
       (SELECT count(*) FROM service_cycles),
       (SELECT count(*) FROM s),
       (SELECT count(DISTINCT unit_number) FROM service_cycles),
       (SELECT count(*) FROM sk),
       (SELECT count(*) FROM sk WHERE versions >= 2),
       (SELECT count(*) FROM service_cycles WHERE missing_cell)
