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
),
steps AS (
    SELECT *, measurement_date - lag(measurement_date) OVER (PARTITION BY orchard_id, plot_id, depth_cm, measurement_year ORDER BY measurement_date) AS step
    FROM ft
),
verdict AS (
    SELECT orchard_id, plot_id, depth_cm, measurement_year,
           coalesce(bool_or(avg_moist <= -199.0), false) AS saturated,
           count(avg_moist) = 0 AS all_null,
           count(*) < 20 AS short,
           coalesce(bool_or(step <> 1), false) AS gapped
    FROM steps GROUP BY orchard_id, plot_id, depth_cm, measurement_year
),
screened AS (
    SELECT f.* FROM ft f JOIN verdict v
    ON v.orchard_id = f.orchard_id AND v.plot_id = f.plot_id AND v.depth_cm = f.depth_cm
   AND v.measurement_year = f.measurement_year
WHERE NOT (v.saturated OR v.all_null OR v.short OR v.gapped)
),
filled AS (
    SELECT * REPLACE (coalesce(irrigation_treatment, 'FI') AS irrigation_treatment,
                      coalesce(pruning_treatment, 'NRP') AS pruning_treatment,
                      coalesce(irrigation_amount, 0.0) AS irrigation_amount)
    FROM screened
),
wide AS (
    SELECT orchard_id, plot_id, measurement_date, CAST(year(measurement_date) AS INTEGER) AS measurement_year,
           avg(CASE WHEN depth_cm = 30 THEN avg_moist END) AS avg_moist_30,
           avg(CASE WHEN depth_cm = 60 THEN avg_moist END) AS avg_moist_60,
           avg(CASE WHEN depth_cm = 90 THEN avg_moist END) AS avg_moist_90,
           avg(CASE WHEN depth_cm = 30 THEN avg_soil_temp END) AS avg_soil_temp_30,
           CAST(orchard_id AS VARCHAR) || '_' || CAST(plot_id AS VARCHAR) || '_' || CAST(year(measurement_date) AS VARCHAR) AS composite_group_id
    FROM filled
    GROUP BY orchard_id, plot_id, measurement_date
    HAVING avg(CASE WHEN depth_cm = 30 THEN avg_moist END) IS NOT NULL
        OR avg(CASE WHEN depth_cm = 60 THEN avg_moist END) IS NOT NULL
        OR avg(CASE WHEN depth_cm = 90 THEN avg_moist END) IS NOT NULL
        OR avg(CASE WHEN depth_cm = 30 THEN avg_soil_temp END) IS NOT NULL
)
SELECT * FROM wide
