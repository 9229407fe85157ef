SELECT sensor_id, measurement_date, depth_cm, soil_moisture, soil_moisture * 10.197 AS head_cm
FROM soil_moisture
