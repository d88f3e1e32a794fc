-- Per source file: rows, unreadable times and amounts, time span.
WITH t AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-5][0-9])?')
                THEN coalesce(try_strptime(time, '%Y-%m-%d %H:%M:%S'), try_strptime(time, '%Y-%m-%d %H:%M')) END AS dt,
           regexp_full_match(trim(rain10), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_amount
    FROM gauge_readings
)
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE dt IS NULL) AS bad_time,
       count(*) FILTER (WHERE NOT ok_amount) AS bad_amount, min(dt) AS first_dt, max(dt) AS last_dt
FROM t GROUP BY file_name
