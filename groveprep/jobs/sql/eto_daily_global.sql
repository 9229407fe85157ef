SELECT CAST(measurement_date AS DATE) AS date, sensor_id, eto AS ETo,
       count(*) OVER (PARTITION BY CAST(measurement_date AS DATE)) AS n_on_date
FROM station_daily
WHERE eto IS NOT NULL
