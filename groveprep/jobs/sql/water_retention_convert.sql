WITH means AS (
    SELECT s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date,
           avg(m.soil_moisture) AS avg_moist, avg(m.soil_temp) AS avg_soil_temp, count(*) AS n_rows
    FROM soil_moisture m JOIN field_sensor s ON s.sensor_id = m.sensor_id
    WHERE s.plot_id IS NOT NULL
    GROUP BY s.orchard_id, s.plot_id, m.depth_cm, m.measurement_year, m.measurement_date
),
sites AS (SELECT orchard_id, max(orchard_name) AS orchard_name FROM field_sensor WHERE orchard_id IS NOT NULL GROUP BY orchard_id),
params AS (SELECT * FROM (VALUES ('bierbeek', 0.005, 1.70, 0.42, 0.11), ('meensel', 0.011, 1.47, 0.45, 0.15),
                                 ('sint_truiden', 0.015, 1.40, 0.50, 0.06)) p(name, alpha, n, theta_s, theta_r))
SELECT m.orchard_id, m.plot_id, m.depth_cm, m.measurement_date, s.orchard_name, m.avg_moist,
       p.theta_r + (p.theta_s - p.theta_r) / power(1 + power(p.alpha * abs(m.avg_moist * 10.197), p.n), 1 - 1 / p.n) AS vwc
FROM means m LEFT JOIN sites s ON s.orchard_id = m.orchard_id LEFT JOIN params p ON p.name = s.orchard_name
