-- Flood rate on panel rows with daily rain at or above 80 and 150 mm.
WITH P AS (@build_risk_panel@), T AS (SELECT unnest([80.0, 150.0]) AS threshold_mm)
SELECT T.threshold_mm, count(P.y) AS n, count(P.y) FILTER (WHERE P.y = 1) AS positives,
       CASE WHEN count(P.y) = 0 THEN NULL ELSE (count(P.y) FILTER (WHERE P.y = 1)) / count(P.y) END AS rate
FROM T LEFT JOIN P ON P.rain_day >= T.threshold_mm GROUP BY T.threshold_mm
