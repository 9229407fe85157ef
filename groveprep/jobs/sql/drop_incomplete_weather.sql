SELECT id, field_id, datetime, avg_temp, avg_humidity
FROM halfhourly_meteo
WHERE avg_temp IS NOT NULL AND avg_humidity IS NOT NULL
