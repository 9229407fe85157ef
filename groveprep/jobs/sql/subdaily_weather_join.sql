WITH probe AS (
    SELECT tree_id,
           CAST(datetime AS DATE) AS date,
           make_timestamp(CAST(round_even(epoch_us(datetime) / 1800000000.0, 0) AS BIGINT) * 1800000000) AS datetime,
           CASE WHEN isnan(vmc_10) THEN NULL ELSE vmc_10 END AS vmc_10, CASE WHEN isnan(vmc_30) THEN NULL ELSE vmc_30 END AS vmc_30, CASE WHEN isnan(vmc_50) THEN NULL ELSE vmc_50 END AS vmc_50, CASE WHEN isnan(vmc_70) THEN NULL ELSE vmc_70 END AS vmc_70,
           CASE WHEN tree_id = '3_2_0' THEN '1' ELSE '3' END AS treatment,
           string_split(tree_id, '_')[-1] AS field_id,
           datetime AS raw_datetime, id
    FROM vol_water_content
    WHERE coalesce(vmc_10 <> -1, false) AND coalesce(vmc_30 <> -1, false) AND coalesce(vmc_50 <> -1, false) AND coalesce(vmc_70 <> -1, false)
),
weather AS (
    SELECT CASE WHEN id = 112546 THEN parsed - INTERVAL 1 DAY ELSE parsed END AS datetime, field_id,
           avg_temp, avg_humidity, wind_speed, wind_dir, radiation, dew_point_kpa, precipitation
    FROM (SELECT *, date_trunc('second', try_strptime(datetime,
              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%g', '%Y/%m/%d %H:%M:%S'])) AS parsed
          FROM halfhourly_meteo) w
)
SELECT p.tree_id, p.datetime, w.avg_temp, w.avg_humidity, w.precipitation
FROM probe p LEFT JOIN weather w ON w.datetime = p.datetime AND w.field_id = TRY_CAST(p.field_id AS BIGINT)
