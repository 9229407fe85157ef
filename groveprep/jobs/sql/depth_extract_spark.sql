-- Depth extract in Spark SQL: daily mean soil readings per plot, depth and day, joined to
-- the orchard, ETo (on the date alone), rain, yearly treatment, irrigation and label.
WITH located AS (
    SELECT s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date,
           m.soil_moisture, m.soil_temp
    FROM soil_moisture m
    JOIN field_sensor s ON s.sensor_id = m.sensor_id
    WHERE s.plot_id IS NOT NULL
),
daily AS (
    SELECT orchard_id, plot_id, depth_cm, measurement_year, measurement_date,
           AVG(soil_moisture) AS avg_moist, AVG(soil_temp) AS avg_soil_temp
    FROM located
    GROUP BY orchard_id, plot_id, depth_cm, measurement_year, measurement_date
),
orchard AS (
    SELECT orchard_id, MAX(orchard_name) AS orchard_name, MAX(soil_text_0to30cm) AS soil_text_0to30cm
    FROM field_sensor WHERE orchard_id IS NOT NULL
    GROUP BY orchard_id
),
eto AS (
    SELECT CAST(measurement_date AS DATE) AS measurement_date, eto AS ETo
    FROM station_daily WHERE eto IS NOT NULL
),
rain AS (
    SELECT orchard_id, CAST(measurement_date AS DATE) AS measurement_date, precip_daily
    FROM station_daily WHERE orchard_id IS NOT NULL
),
irr AS (
    SELECT plot_id, CAST(irrigation_date AS DATE) AS measurement_date, irrigation_amount
    FROM irrigation_intervention
),
label AS (
    SELECT plot_id, CAST(measurement_date AS DATE) AS measurement_date, swp_mpa FROM swp
)
SELECT d.orchard_id, d.plot_id, d.depth_cm, d.measurement_year, d.measurement_date,
       d.avg_moist, d.avg_soil_temp, o.orchard_name, o.soil_text_0to30cm, e.ETo, r.precip_daily,
       t.irrigation_treatment, t.pruning_treatment, i.irrigation_amount, l.swp_mpa
FROM daily d
JOIN orchard o ON o.orchard_id = d.orchard_id
JOIN eto e ON e.measurement_date = d.measurement_date
LEFT JOIN rain r ON r.measurement_date = d.measurement_date AND r.orchard_id = d.orchard_id
LEFT JOIN treatment t ON t.plot_id = d.plot_id AND t.treatment_year = d.measurement_year
LEFT JOIN irr i ON i.plot_id = d.plot_id AND i.measurement_date = d.measurement_date
LEFT JOIN label l ON l.plot_id = d.plot_id AND l.measurement_date = d.measurement_date
