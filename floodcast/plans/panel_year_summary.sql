-- Panel size per year.
WITH P AS (@build_risk_panel@)
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS rows, count(DISTINCT adm_cd) AS zones,
       CAST(sum(y) AS BIGINT) AS positives, sum(y) / count(*) AS rate, min(date) AS first_date, max(date) AS last_date
FROM P GROUP BY 1
