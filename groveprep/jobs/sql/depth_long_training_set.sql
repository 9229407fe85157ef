WITH filled AS (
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
    SELECT * REPLACE (coalesce(irrigation_treatment, 'FI') AS irrigation_treatment,
                      coalesce(pruning_treatment, 'NRP') AS pruning_treatment,
                      coalesce(irrigation_amount, 0.0) AS irrigation_amount)
    FROM ft
),
stepped AS (
    SELECT *, date_diff('day', lag(measurement_date) OVER (PARTITION BY orchard_id, plot_id, depth_cm, measurement_year ORDER BY measurement_date), measurement_date) AS step
    FROM filled
),
screened AS (
    SELECT * EXCLUDE (step)
    FROM stepped
    WINDOW series AS (PARTITION BY orchard_id, plot_id, depth_cm, measurement_year)
    QUALIFY count(*) OVER series >= 20 AND coalesce(min(avg_moist) OVER series > -199, false) AND coalesce(bool_and(step = 1) OVER series, true)
),
placed AS (
    SELECT *, concat_ws('_', coalesce(CAST(orchard_id AS VARCHAR), 'None'), coalesce(CAST(plot_id AS VARCHAR), 'None'), coalesce(CAST(depth_cm AS VARCHAR), 'None'), coalesce(CAST(measurement_year AS VARCHAR), 'None')) AS series, row_number() OVER (ORDER BY orchard_id, plot_id, depth_cm, measurement_year, measurement_date) AS place
    FROM screened
),
series_codes AS (
    SELECT series AS value, row_number() OVER (ORDER BY min(place)) - 1 AS code FROM placed GROUP BY 1
),
irrigation_codes AS (
    SELECT irrigation_treatment AS value, row_number() OVER (ORDER BY min(place)) - 1 AS code FROM placed GROUP BY 1
),
pruning_codes AS (
    SELECT pruning_treatment AS value, row_number() OVER (ORDER BY min(place)) - 1 AS code FROM placed GROUP BY 1
),
coded AS (
    SELECT p.* REPLACE (i.code AS irrigation_treatment, r.code AS pruning_treatment), s.code AS composite_group_id, month(measurement_date) AS month,
           row_number() OVER (PARTITION BY series ORDER BY measurement_date) - 1 AS time_idx
    FROM placed p
    JOIN series_codes s ON s.value = p.series
    JOIN irrigation_codes i ON i.value = p.irrigation_treatment
    JOIN pruning_codes r ON r.value = p.pruning_treatment
),
split AS (
    SELECT 'train' AS split, * FROM coded WHERE measurement_date <= DATE '2009-01-01'
    UNION ALL
    SELECT 'val', * REPLACE (CASE WHEN day(measurement_date) <= 14 THEN swp_mpa END AS swp_mpa) FROM coded WHERE measurement_date > DATE '2009-01-01'
    UNION ALL
    SELECT 'test', * REPLACE (CASE WHEN day(measurement_date) > 14 THEN swp_mpa END AS swp_mpa) FROM coded WHERE measurement_date > DATE '2009-01-01'
),
ranges AS (
    SELECT min(avg_moist) AS avg_moist_min, max(avg_moist) AS avg_moist_max, min(avg_soil_temp) AS avg_soil_temp_min, max(avg_soil_temp) AS avg_soil_temp_max, min(ETo) AS ETo_min, max(ETo) AS ETo_max, min(precip_daily) AS precip_daily_min, max(precip_daily) AS precip_daily_max, min(irrigation_amount) AS irrigation_amount_min, max(irrigation_amount) AS irrigation_amount_max, min(swp_mpa) AS swp_mpa_min, max(swp_mpa) AS swp_mpa_max
    FROM split WHERE split = 'train'
)
SELECT split, orchard_id, plot_id, depth_cm, measurement_year, measurement_date, 2.0 * (avg_moist - s.avg_moist_min) / nullif(s.avg_moist_max - s.avg_moist_min, 0) - 1 AS avg_moist, 2.0 * (avg_soil_temp - s.avg_soil_temp_min) / nullif(s.avg_soil_temp_max - s.avg_soil_temp_min, 0) - 1 AS avg_soil_temp,
       orchard_name, soil_text_0to30cm, 2.0 * (ETo - s.ETo_min) / nullif(s.ETo_max - s.ETo_min, 0) - 1 AS ETo, 2.0 * (precip_daily - s.precip_daily_min) / nullif(s.precip_daily_max - s.precip_daily_min, 0) - 1 AS precip_daily, irrigation_treatment, pruning_treatment,
       2.0 * (irrigation_amount - s.irrigation_amount_min) / nullif(s.irrigation_amount_max - s.irrigation_amount_min, 0) - 1 AS irrigation_amount, 2.0 * (swp_mpa - s.swp_mpa_min) / nullif(s.swp_mpa_max - s.swp_mpa_min, 0) - 1 AS swp_mpa, composite_group_id, month, time_idx
FROM split, ranges s
