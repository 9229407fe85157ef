SELECT date, field_id, temp, precip_mm, eto_mm
FROM daily_meteo
