WITH means AS (
    SELECT s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date,
           avg(m.soil_moisture) AS avg_moist, avg(m.soil_temp) AS avg_soil_temp, count(*) AS n_rows
    FROM soil_moisture m JOIN field_sensor s ON s.sensor_id = m.sensor_id
    WHERE s.plot_id IS NOT NULL
    GROUP BY s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date
),
orchard AS (SELECT orchard_id, max(orchard_name) AS orchard_name, max(soil_text_0to30cm) AS soil_text_0to30cm
                FROM field_sensor WHERE orchard_id IS NOT NULL GROUP BY orchard_id),
ft AS (
    SELECT m.orchard_id, m.plot_id, m.depth_cm, m.measurement_year, m.measurement_date, m.avg_moist, m.avg_soil_temp,
           o.orchard_name, o.soil_text_0to30cm, e.eto AS ETo, r.precip_daily,
           t.irrigation_treatment, t.pruning_treatment, i.irrigation_amount, w.swp_mpa
    FROM means m
    JOIN orchard o ON o.orchard_id = m.orchard_id
    JOIN (SELECT CAST(measurement_date AS DATE) AS d, eto FROM station_daily WHERE eto IS NOT NULL) e
      ON e.d = m.measurement_date
    LEFT JOIN (SELECT orchard_id, CAST(measurement_date AS DATE) AS d, precip_daily FROM station_daily
               WHERE orchard_id IS NOT NULL) r ON r.d = m.measurement_date AND r.orchard_id = m.orchard_id
    LEFT JOIN treatment t ON t.plot_id = m.plot_id AND t.treatment_year = m.measurement_year
    LEFT JOIN (SELECT plot_id, CAST(irrigation_date AS DATE) AS d, irrigation_amount FROM irrigation_intervention) i
      ON i.plot_id = m.plot_id AND i.d = m.measurement_date
    LEFT JOIN (SELECT plot_id, CAST(measurement_date AS DATE) AS d, swp_mpa FROM swp) w
      ON w.plot_id = m.plot_id AND w.d = m.measurement_date
)
SELECT * FROM ft
