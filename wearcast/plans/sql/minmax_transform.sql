-- Both telemetry tables scaled with the training range of each feature.
WITH ranges AS (
  SELECT min(CASE WHEN isnan(setting_1) THEN NULL ELSE setting_1 END) AS lo_setting_1, max(CASE WHEN isnan(setting_1) THEN NULL ELSE setting_1 END) AS hi_setting_1,
         min(CASE WHEN isnan(setting_2) THEN NULL ELSE setting_2 END) AS lo_setting_2, max(CASE WHEN isnan(setting_2) THEN NULL ELSE setting_2 END) AS hi_setting_2,
         min(CASE WHEN isnan(T24) THEN NULL ELSE T24 END) AS lo_T24, max(CASE WHEN isnan(T24) THEN NULL ELSE T24 END) AS hi_T24,
         min(CASE WHEN isnan(T30) THEN NULL ELSE T30 END) AS lo_T30, max(CASE WHEN isnan(T30) THEN NULL ELSE T30 END) AS hi_T30,
         min(CASE WHEN isnan(T50) THEN NULL ELSE T50 END) AS lo_T50, max(CASE WHEN isnan(T50) THEN NULL ELSE T50 END) AS hi_T50,
         min(CASE WHEN isnan(P15) THEN NULL ELSE P15 END) AS lo_P15, max(CASE WHEN isnan(P15) THEN NULL ELSE P15 END) AS hi_P15,
         min(CASE WHEN isnan(P30) THEN NULL ELSE P30 END) AS lo_P30, max(CASE WHEN isnan(P30) THEN NULL ELSE P30 END) AS hi_P30,
         min(CASE WHEN isnan(Nf) THEN NULL ELSE Nf END) AS lo_Nf, max(CASE WHEN isnan(Nf) THEN NULL ELSE Nf END) AS hi_Nf,
         min(CASE WHEN isnan(Nc) THEN NULL ELSE Nc END) AS lo_Nc, max(CASE WHEN isnan(Nc) THEN NULL ELSE Nc END) AS hi_Nc,
         min(CASE WHEN isnan(Ps30) THEN NULL ELSE Ps30 END) AS lo_Ps30, max(CASE WHEN isnan(Ps30) THEN NULL ELSE Ps30 END) AS hi_Ps30,
         min(CASE WHEN isnan(phi) THEN NULL ELSE phi END) AS lo_phi, max(CASE WHEN isnan(phi) THEN NULL ELSE phi END) AS hi_phi,
         min(CASE WHEN isnan(NRf) THEN NULL ELSE NRf END) AS lo_NRf, max(CASE WHEN isnan(NRf) THEN NULL ELSE NRf END) AS hi_NRf,
         min(CASE WHEN isnan(NRc) THEN NULL ELSE NRc END) AS lo_NRc, max(CASE WHEN isnan(NRc) THEN NULL ELSE NRc END) AS hi_NRc,
         min(CASE WHEN isnan(BPR) THEN NULL ELSE BPR END) AS lo_BPR, max(CASE WHEN isnan(BPR) THEN NULL ELSE BPR END) AS hi_BPR,
         min(CASE WHEN isnan(htBleed) THEN NULL ELSE htBleed END) AS lo_htBleed, max(CASE WHEN isnan(htBleed) THEN NULL ELSE htBleed END) AS hi_htBleed,
         min(CASE WHEN isnan(W31) THEN NULL ELSE W31 END) AS lo_W31, max(CASE WHEN isnan(W31) THEN NULL ELSE W31 END) AS hi_W31,
         min(CASE WHEN isnan(W32) THEN NULL ELSE W32 END) AS lo_W32, max(CASE WHEN isnan(W32) THEN NULL ELSE W32 END) AS hi_W32
  FROM engine_runs
)
SELECT 'engine_runs' AS source, unit_number, time_cycles, CAST(NULL AS TIMESTAMP) AS received_at,
       CASE WHEN hi_setting_1 = lo_setting_1 THEN CASE WHEN isnan(setting_1) THEN NULL ELSE setting_1 END - lo_setting_1 ELSE (CASE WHEN isnan(setting_1) THEN NULL ELSE setting_1 END - lo_setting_1) / (hi_setting_1 - lo_setting_1) END AS setting_1,
       CASE WHEN hi_setting_2 = lo_setting_2 THEN CASE WHEN isnan(setting_2) THEN NULL ELSE setting_2 END - lo_setting_2 ELSE (CASE WHEN isnan(setting_2) THEN NULL ELSE setting_2 END - lo_setting_2) / (hi_setting_2 - lo_setting_2) END AS setting_2,
       CASE WHEN hi_T24 = lo_T24 THEN CASE WHEN isnan(T24) THEN NULL ELSE T24 END - lo_T24 ELSE (CASE WHEN isnan(T24) THEN NULL ELSE T24 END - lo_T24) / (hi_T24 - lo_T24) END AS T24,
       CASE WHEN hi_T30 = lo_T30 THEN CASE WHEN isnan(T30) THEN NULL ELSE T30 END - lo_T30 ELSE (CASE WHEN isnan(T30) THEN NULL ELSE T30 END - lo_T30) / (hi_T30 - lo_T30) END AS T30,
       CASE WHEN hi_T50 = lo_T50 THEN CASE WHEN isnan(T50) THEN NULL ELSE T50 END - lo_T50 ELSE (CASE WHEN isnan(T50) THEN NULL ELSE T50 END - lo_T50) / (hi_T50 - lo_T50) END AS T50,
       CASE WHEN hi_P15 = lo_P15 THEN CASE WHEN isnan(P15) THEN NULL ELSE P15 END - lo_P15 ELSE (CASE WHEN isnan(P15) THEN NULL ELSE P15 END - lo_P15) / (hi_P15 - lo_P15) END AS P15,
       CASE WHEN hi_P30 = lo_P30 THEN CASE WHEN isnan(P30) THEN NULL ELSE P30 END - lo_P30 ELSE (CASE WHEN isnan(P30) THEN NULL ELSE P30 END - lo_P30) / (hi_P30 - lo_P30) END AS P30,
       CASE WHEN hi_Nf = lo_Nf THEN CASE WHEN isnan(Nf) THEN NULL ELSE Nf END - lo_Nf ELSE (CASE WHEN isnan(Nf) THEN NULL ELSE Nf END - lo_Nf) / (hi_Nf - lo_Nf) END AS Nf,
       CASE WHEN hi_Nc = lo_Nc THEN CASE WHEN isnan(Nc) THEN NULL ELSE Nc END - lo_Nc ELSE (CASE WHEN isnan(Nc) THEN NULL ELSE Nc END - lo_Nc) / (hi_Nc - lo_Nc) END AS Nc,
       CASE WHEN hi_Ps30 = lo_Ps30 THEN CASE WHEN isnan(Ps30) THEN NULL ELSE Ps30 END - lo_Ps30 ELSE (CASE WHEN isnan(Ps30) THEN NULL ELSE Ps30 END - lo_Ps30) / (hi_Ps30 - lo_Ps30) END AS Ps30,
       CASE WHEN hi_phi = lo_phi THEN CASE WHEN isnan(phi) THEN NULL ELSE phi END - lo_phi ELSE (CASE WHEN isnan(phi) THEN NULL ELSE phi END - lo_phi) / (hi_phi - lo_phi) END AS phi,
       CASE WHEN hi_NRf = lo_NRf THEN CASE WHEN isnan(NRf) THEN NULL ELSE NRf END - lo_NRf ELSE (CASE WHEN isnan(NRf) THEN NULL ELSE NRf END - lo_NRf) / (hi_NRf - lo_NRf) END AS NRf,
       CASE WHEN hi_NRc = lo_NRc THEN CASE WHEN isnan(NRc) THEN NULL ELSE NRc END - lo_NRc ELSE (CASE WHEN isnan(NRc) THEN NULL ELSE NRc END - lo_NRc) / (hi_NRc - lo_NRc) END AS NRc,
       CASE WHEN hi_BPR = lo_BPR THEN CASE WHEN isnan(BPR) THEN NULL ELSE BPR END - lo_BPR ELSE (CASE WHEN isnan(BPR) THEN NULL ELSE BPR END - lo_BPR) / (hi_BPR - lo_BPR) END AS BPR,
       CASE WHEN hi_htBleed = lo_htBleed THEN CASE WHEN isnan(htBleed) THEN NULL ELSE htBleed END - lo_htBleed ELSE (CASE WHEN isnan(htBleed) THEN NULL ELSE htBleed END - lo_htBleed) / (hi_htBleed - lo_htBleed) END AS htBleed,
       CASE WHEN hi_W31 = lo_W31 THEN CASE WHEN isnan(W31) THEN NULL ELSE W31 END - lo_W31 ELSE (CASE WHEN isnan(W31) THEN NULL ELSE W31 END - lo_W31) / (hi_W31 - lo_W31) END AS W31,
       CASE WHEN hi_W32 = lo_W32 THEN CASE WHEN isnan(W32) THEN NULL ELSE W32 END - lo_W32 ELSE (CASE WHEN isnan(W32) THEN NULL ELSE W32 END - lo_W32) / (hi_W32 - lo_W32) END AS W32
FROM engine_runs, ranges
UNION ALL
SELECT 'service_cycles', unit_number, time_cycles, received_at,
       CASE WHEN hi_setting_1 = lo_setting_1 THEN CASE WHEN isnan(setting_1) THEN NULL ELSE setting_1 END - lo_setting_1 ELSE (CASE WHEN isnan(setting_1) THEN NULL ELSE setting_1 END - lo_setting_1) / (hi_setting_1 - lo_setting_1) END AS setting_1,
       CASE WHEN hi_setting_2 = lo_setting_2 THEN CASE WHEN isnan(setting_2) THEN NULL ELSE setting_2 END - lo_setting_2 ELSE (CASE WHEN isnan(setting_2) THEN NULL ELSE setting_2 END - lo_setting_2) / (hi_setting_2 - lo_setting_2) END AS setting_2,
       CASE WHEN hi_T24 = lo_T24 THEN CASE WHEN isnan(T24) THEN NULL ELSE T24 END - lo_T24 ELSE (CASE WHEN isnan(T24) THEN NULL ELSE T24 END - lo_T24) / (hi_T24 - lo_T24) END AS T24,
       CASE WHEN hi_T30 = lo_T30 THEN CASE WHEN isnan(T30) THEN NULL ELSE T30 END - lo_T30 ELSE (CASE WHEN isnan(T30) THEN NULL ELSE T30 END - lo_T30) / (hi_T30 - lo_T30) END AS T30,
       CASE WHEN hi_T50 = lo_T50 THEN CASE WHEN isnan(T50) THEN NULL ELSE T50 END - lo_T50 ELSE (CASE WHEN isnan(T50) THEN NULL ELSE T50 END - lo_T50) / (hi_T50 - lo_T50) END AS T50,
       CASE WHEN hi_P15 = lo_P15 THEN CASE WHEN isnan(P15) THEN NULL ELSE P15 END - lo_P15 ELSE (CASE WHEN isnan(P15) THEN NULL ELSE P15 END - lo_P15) / (hi_P15 - lo_P15) END AS P15,
       CASE WHEN hi_P30 = lo_P30 THEN CASE WHEN isnan(P30) THEN NULL ELSE P30 END - lo_P30 ELSE (CASE WHEN isnan(P30) THEN NULL ELSE P30 END - lo_P30) / (hi_P30 - lo_P30) END AS P30,
       CASE WHEN hi_Nf = lo_Nf THEN CASE WHEN isnan(Nf) THEN NULL ELSE Nf END - lo_Nf ELSE (CASE WHEN isnan(Nf) THEN NULL ELSE Nf END - lo_Nf) / (hi_Nf - lo_Nf) END AS Nf,
       CASE WHEN hi_Nc = lo_Nc THEN CASE WHEN isnan(Nc) THEN NULL ELSE Nc END - lo_Nc ELSE (CASE WHEN isnan(Nc) THEN NULL ELSE Nc END - lo_Nc) / (hi_Nc - lo_Nc) END AS Nc,
       CASE WHEN hi_Ps30 = lo_Ps30 THEN CASE WHEN isnan(Ps30) THEN NULL ELSE Ps30 END - lo_Ps30 ELSE (CASE WHEN isnan(Ps30) THEN NULL ELSE Ps30 END - lo_Ps30) / (hi_Ps30 - lo_Ps30) END AS Ps30,
       CASE WHEN hi_phi = lo_phi THEN CASE WHEN isnan(phi) THEN NULL ELSE phi END - lo_phi ELSE (CASE WHEN isnan(phi) THEN NULL ELSE phi END - lo_phi) / (hi_phi - lo_phi) END AS phi,
       CASE WHEN hi_NRf = lo_NRf THEN CASE WHEN isnan(NRf) THEN NULL ELSE NRf END - lo_NRf ELSE (CASE WHEN isnan(NRf) THEN NULL ELSE NRf END - lo_NRf) / (hi_NRf - lo_NRf) END AS NRf,
       CASE WHEN hi_NRc = lo_NRc THEN CASE WHEN isnan(NRc) THEN NULL ELSE NRc END - lo_NRc ELSE (CASE WHEN isnan(NRc) THEN NULL ELSE NRc END - lo_NRc) / (hi_NRc - lo_NRc) END AS NRc,
       CASE WHEN hi_BPR = lo_BPR THEN CASE WHEN isnan(BPR) THEN NULL ELSE BPR END - lo_BPR ELSE (CASE WHEN isnan(BPR) THEN NULL ELSE BPR END - lo_BPR) / (hi_BPR - lo_BPR) END AS BPR,
       CASE WHEN hi_htBleed = lo_htBleed THEN CASE WHEN isnan(htBleed) THEN NULL ELSE htBleed END - lo_htBleed ELSE (CASE WHEN isnan(htBleed) THEN NULL ELSE htBleed END - lo_htBleed) / (hi_htBleed - lo_htBleed) END AS htBleed,
       CASE WHEN hi_W31 = lo_W31 THEN CASE WHEN isnan(W31) THEN NULL ELSE W31 END - lo_W31 ELSE (CASE WHEN isnan(W31) THEN NULL ELSE W31 END - lo_W31) / (hi_W31 - lo_W31) END AS W31,
       CASE WHEN hi_W32 = lo_W32 THEN CASE WHEN isnan(W32) THEN NULL ELSE W32 END - lo_W32 ELSE (CASE WHEN isnan(W32) THEN NULL ELSE W32 END - lo_W32) / (hi_W32 - lo_W32) END AS W32
FROM service_cycles, ranges
