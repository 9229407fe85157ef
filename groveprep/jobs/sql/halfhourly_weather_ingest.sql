WITH weather AS (
    SELECT CASE WHEN id = 112546 THEN parsed - INTERVAL 1 DAY ELSE parsed END AS datetime, field_id,
           avg_temp, avg_humidity, wind_speed, wind_dir, radiation, dew_point_kpa, precipitation
    FROM (SELECT *, date_trunc('second', try_strptime(datetime,
              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%g', '%Y/%m/%d %H:%M:%S'])) AS parsed
          FROM halfhourly_meteo) w
)
SELECT * FROM weather
