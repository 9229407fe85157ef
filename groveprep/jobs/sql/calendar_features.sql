SELECT id, CAST(month(datetime) AS INTEGER) AS month, CAST(year(datetime) AS INTEGER) AS year,
       CAST(hour(datetime) AS INTEGER) AS hour, CAST(day(datetime) AS INTEGER) AS day
FROM vol_water_content
