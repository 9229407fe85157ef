SELECT date, field_id, temp, precip_mm, eto_mm
FROM daily_meteo
WHERE date BETWEEN DATE '2010-01-01' AND DATE '2010-03-31'
