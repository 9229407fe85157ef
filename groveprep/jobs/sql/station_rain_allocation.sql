SELECT orchard_id, CAST(measurement_date AS DATE) AS date, sensor_id, precip_daily
FROM station_daily
WHERE orchard_id IS NOT NULL
