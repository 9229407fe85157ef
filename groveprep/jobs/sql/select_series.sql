WITH means AS (
    SELECT s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date,
           avg(m.soil_moisture) AS avg_moist, avg(m.soil_temp) AS avg_soil_temp, count(*) AS n_rows
    FROM soil_moisture m JOIN field_sensor s ON s.sensor_id = m.sensor_id
    WHERE s.plot_id IS NOT NULL
    GROUP BY s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date
)
SELECT m.* FROM means m
WHERE (m.orchard_id, m.plot_id, m.depth_cm, m.measurement_year) IN (
    SELECT (orchard_id, plot_id, depth_cm, measurement_year) FROM means GROUP BY ALL HAVING count(*) >= 30)
