WITH means AS (
    SELECT s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date,
           avg(m.soil_moisture) AS avg_moist, avg(m.soil_temp) AS avg_soil_temp, count(*) AS n_rows
    FROM soil_moisture m JOIN field_sensor s ON s.sensor_id = m.sensor_id
    WHERE s.plot_id IS NOT NULL
    GROUP BY s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date
)
SELECT orchard_id, plot_id, depth_cm, measurement_year, measurement_date,
       concat_ws('_', coalesce(CAST(orchard_id AS VARCHAR), 'None'), coalesce(CAST(plot_id AS VARCHAR), 'None'),
                 coalesce(CAST(depth_cm AS VARCHAR), 'None'), coalesce(CAST(measurement_year AS VARCHAR), 'None')) AS composite_group_id
FROM means
