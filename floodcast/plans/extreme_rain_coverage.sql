-- Largest daily rain of the panel and rows above 200 and 300 mm.
WITH P AS (@build_risk_panel@)
SELECT max(rain_day) AS max_rain_day, count(*) FILTER (WHERE rain_day > 200) AS rows_over_200,
       count(*) FILTER (WHERE rain_day > 300) AS rows_over_300,
       count(*) FILTER (WHERE rain_day > 200 AND y = 1) AS positives_over_200
FROM P
