-- Monthly totals, wettest day, rainy days and largest 60-minute sum per district.
WITH W AS (@daily_rain_features@)
SELECT gu, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, sum(rain_day) AS total_mm,
       max(rain_day) AS max_day_mm, count(*) FILTER (WHERE rain_day >= 1.0) AS rainy_days,
       max(rain_max60) AS max60_mm, count(*) AS days
FROM W GROUP BY 1, 2, 3
