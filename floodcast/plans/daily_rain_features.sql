-- Dense per-district daily rain from office gauge files: sum, peak 10-minute amount,
-- peak 6-row rolling sum, trailing 1/3/7/14/30-day sums and the 7 days before.
WITH lookup AS (
    SELECT nfc_normalize(station) AS station_nfc, min(gu) AS lookup_gu
    FROM gauge_stations GROUP BY 1
), typed AS (
    SELECT r.file_name, r.line_no, nfc_normalize(r.station) AS st,
           coalesce(try_strptime(r.time, '%Y-%m-%d %H:%M:%S'), try_strptime(r.time, '%Y-%m-%d %H:%M')) AS dt,
           CASE WHEN regexp_full_match(trim(r.rain10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(r.rain10) AS DOUBLE) ELSE 0.0 END AS amt,
           contains(nfc_normalize(r.file_name), '구청') AS is_office
    FROM gauge_readings r
), named AS (
    SELECT t.*,
           CASE WHEN suffix(st, '구청') THEN
                CASE WHEN suffix(left(st, length(st) - 2), '구') THEN left(st, length(st) - 2)
                     ELSE left(st, length(st) - 2) || '구' END
                ELSE l.lookup_gu END AS gu
    FROM typed t LEFT JOIN lookup l ON t.st = l.station_nfc
), kept AS (
    SELECT * FROM named WHERE is_office AND gu IS NOT NULL AND dt IS NOT NULL
), rolled AS (
    SELECT *, sum(amt) OVER (PARTITION BY gu ORDER BY dt, file_name, line_no
                             ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS roll
    FROM kept
), daily AS (
    SELECT gu, CAST(dt AS DATE) AS date, sum(amt) AS rain_day, max(amt) AS rain_max10, max(roll) AS rain_max60
    FROM rolled GROUP BY 1, 2
), span AS (
    SELECT gu, min(date) AS d0, max(date) AS d1 FROM daily GROUP BY 1
), cal AS (
    SELECT gu, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span
), dense AS (
    SELECT c.gu, c.date, coalesce(d.rain_day, 0.0) AS rain_day, coalesce(d.rain_max10, 0.0) AS rain_max10,
           coalesce(d.rain_max60, 0.0) AS rain_max60
    FROM cal c LEFT JOIN daily d ON c.gu = d.gu AND c.date = d.date
)
SELECT gu, date, rain_day, rain_max10, rain_max60,
       rain_day AS rain_1d,
       sum(rain_day) OVER (PARTITION BY gu ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rain_3d,
       sum(rain_day) OVER (PARTITION BY gu ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rain_7d,
       sum(rain_day) OVER (PARTITION BY gu ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rain_14d,
       sum(rain_day) OVER (PARTITION BY gu ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rain_30d,
       coalesce(sum(rain_day) OVER (PARTITION BY gu ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0.0) AS rain_ante7
FROM dense
