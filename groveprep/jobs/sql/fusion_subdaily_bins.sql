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
),
joined AS (
    SELECT p.*, t.plot_id, w.avg_temp, w.avg_humidity, w.wind_speed, w.wind_dir, w.radiation, w.dew_point_kpa, w.precipitation,
           CAST(floor(epoch_us(p.datetime) / 14400000000.0) AS BIGINT) AS bin
    FROM probe p
    LEFT JOIN trees t ON t.tree_id = p.tree_id
    LEFT JOIN weather w ON w.datetime = p.datetime AND w.field_id = TRY_CAST(p.field_id AS BIGINT)
),
agg AS (
    SELECT tree_id, bin,
           arg_max(treatment, (datetime, raw_datetime, id)) FILTER (WHERE treatment IS NOT NULL) AS treatment,
           arg_max(field_id, (datetime, raw_datetime, id)) FILTER (WHERE field_id IS NOT NULL) AS field_id,
           arg_max(date, (datetime, raw_datetime, id)) FILTER (WHERE date IS NOT NULL) AS date,
           arg_max(plot_id, (datetime, raw_datetime, id)) FILTER (WHERE plot_id IS NOT NULL) AS plot_id,
           avg(vmc_10) AS vmc_10, avg(vmc_30) AS vmc_30, avg(vmc_50) AS vmc_50, avg(vmc_70) AS vmc_70,
           avg(avg_temp) AS avg_temp, avg(avg_humidity) AS avg_humidity, avg(wind_speed) AS wind_speed,
           avg(wind_dir) AS wind_dir, avg(radiation) AS radiation, avg(dew_point_kpa) AS dew_point_kpa,
           coalesce(sum(precipitation), 0) AS precipitation
    FROM joined GROUP BY tree_id, bin
),
span AS (SELECT tree_id, min(bin) AS lo, max(bin) AS hi FROM agg GROUP BY tree_id),
grid AS (SELECT tree_id, unnest(range(lo, hi + 1)) AS bin FROM span),
bins AS (
    SELECT g.tree_id, make_timestamp(g.bin * 14400000000) AS datetime, a.treatment, a.field_id, a.date, a.plot_id,
           a.vmc_10, a.vmc_30, a.vmc_50, a.vmc_70, a.avg_temp, a.avg_humidity, a.wind_speed, a.wind_dir, a.radiation,
           a.dew_point_kpa, coalesce(a.precipitation, 0.0) AS precipitation
    FROM grid g LEFT JOIN agg a ON a.tree_id = g.tree_id AND a.bin = g.bin
)
SELECT * FROM bins
