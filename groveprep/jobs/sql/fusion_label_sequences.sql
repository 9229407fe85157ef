WITH features AS (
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
    ),
    labels AS (
        SELECT DISTINCT CAST(date AS DATE) AS date, tree_id, avg_swp, CAST(treatment AS VARCHAR) AS treatment FROM tree_swp
    )
    SELECT b.*, coalesce(i.irr_mm, 0.0) AS irr_mm,
           CASE WHEN l.avg_swp < -2.0 THEN NULL ELSE l.avg_swp END AS avg_swp
    FROM bins b
    LEFT JOIN irrigation i ON i.date = b.date AND i.plot_id = b.plot_id
         AND i.treatment = TRY_CAST(b.treatment AS INTEGER) AND i.field_id = TRY_CAST(b.field_id AS BIGINT)
    LEFT JOIN labels l ON CAST(l.date AS TIMESTAMP) + INTERVAL 12 HOUR = b.datetime AND l.tree_id = b.tree_id AND l.treatment = b.treatment
    WHERE b.avg_temp IS NOT NULL AND b.avg_humidity IS NOT NULL
),
bins AS (
    SELECT f.* EXCLUDE (avg_swp, irr_mm),
           coalesce((SELECT sum(i.irr_mm) FROM irrigation i
                     WHERE i.date = f.date AND i.plot_id = f.plot_id AND i.treatment = TRY_CAST(f.treatment AS BIGINT)
                       AND i.field_id = TRY_CAST(f.field_id AS BIGINT)), 0) AS irr_mm
    FROM (SELECT DISTINCT ON (tree_id, datetime) * FROM features) f
),
labels AS (SELECT DISTINCT tree_id, datetime, treatment, avg_swp FROM features WHERE avg_swp IS NOT NULL AND NOT isnan(avg_swp)),
steps AS (SELECT *, unnest(range(30, 0, -1)) AS back FROM labels),
lists AS (
    SELECT CASE WHEN s.datetime <= TIMESTAMP '2010-07-01 00:00:00' THEN 'train' WHEN day(s.datetime) <= 14 THEN 'val' ELSE 'test' END AS split,
           s.tree_id, s.datetime, s.treatment, s.avg_swp, list(b.vmc_10 ORDER BY back DESC) AS vmc_10, list(b.vmc_30 ORDER BY back DESC) AS vmc_30, list(b.vmc_50 ORDER BY back DESC) AS vmc_50, list(b.vmc_70 ORDER BY back DESC) AS vmc_70, list(b.avg_temp ORDER BY back DESC) AS avg_temp, list(b.dew_point_kpa ORDER BY back DESC) AS dew_point_kpa, list(b.wind_speed ORDER BY back DESC) AS wind_speed, list(b.radiation ORDER BY back DESC) AS radiation, list(b.precipitation ORDER BY back DESC) AS precipitation, list(b.irr_mm ORDER BY back DESC) AS irr_mm
    FROM steps s
    LEFT JOIN bins b ON b.tree_id = s.tree_id AND b.datetime = s.datetime - to_hours(4 * back)
    GROUP BY ALL
),
ranges AS (
    SELECT min(avg_swp) AS avg_swp_min, max(avg_swp) AS avg_swp_max, min(list_min(vmc_10)) AS vmc_10_min, max(list_max(vmc_10)) AS vmc_10_max, min(list_min(vmc_30)) AS vmc_30_min, max(list_max(vmc_30)) AS vmc_30_max, min(list_min(vmc_50)) AS vmc_50_min, max(list_max(vmc_50)) AS vmc_50_max, min(list_min(vmc_70)) AS vmc_70_min, max(list_max(vmc_70)) AS vmc_70_max, min(list_min(avg_temp)) AS avg_temp_min, max(list_max(avg_temp)) AS avg_temp_max, min(list_min(dew_point_kpa)) AS dew_point_kpa_min, max(list_max(dew_point_kpa)) AS dew_point_kpa_max, min(list_min(wind_speed)) AS wind_speed_min, max(list_max(wind_speed)) AS wind_speed_max, min(list_min(radiation)) AS radiation_min, max(list_max(radiation)) AS radiation_max, min(list_min(precipitation)) AS precipitation_min, max(list_max(precipitation)) AS precipitation_max, min(list_min(irr_mm)) AS irr_mm_min, max(list_max(irr_mm)) AS irr_mm_max
    FROM lists WHERE split = 'train'
)
SELECT split, tree_id, datetime, treatment, 2.0 * (avg_swp - s.avg_swp_min) / nullif(s.avg_swp_max - s.avg_swp_min, 0) - 1 AS avg_swp,
       list_transform(vmc_10, lambda x: 2.0 * (x - s.vmc_10_min) / nullif(s.vmc_10_max - s.vmc_10_min, 0) - 1) AS vmc_10, list_transform(vmc_30, lambda x: 2.0 * (x - s.vmc_30_min) / nullif(s.vmc_30_max - s.vmc_30_min, 0) - 1) AS vmc_30, list_transform(vmc_50, lambda x: 2.0 * (x - s.vmc_50_min) / nullif(s.vmc_50_max - s.vmc_50_min, 0) - 1) AS vmc_50, list_transform(vmc_70, lambda x: 2.0 * (x - s.vmc_70_min) / nullif(s.vmc_70_max - s.vmc_70_min, 0) - 1) AS vmc_70, list_transform(avg_temp, lambda x: 2.0 * (x - s.avg_temp_min) / nullif(s.avg_temp_max - s.avg_temp_min, 0) - 1) AS avg_temp, list_transform(dew_point_kpa, lambda x: 2.0 * (x - s.dew_point_kpa_min) / nullif(s.dew_point_kpa_max - s.dew_point_kpa_min, 0) - 1) AS dew_point_kpa, list_transform(wind_speed, lambda x: 2.0 * (x - s.wind_speed_min) / nullif(s.wind_speed_max - s.wind_speed_min, 0) - 1) AS wind_speed, list_transform(radiation, lambda x: 2.0 * (x - s.radiation_min) / nullif(s.radiation_max - s.radiation_min, 0) - 1) AS radiation, list_transform(precipitation, lambda x: 2.0 * (x - s.precipitation_min) / nullif(s.precipitation_max - s.precipitation_min, 0) - 1) AS precipitation, list_transform(irr_mm, lambda x: 2.0 * (x - s.irr_mm_min) / nullif(s.irr_mm_max - s.irr_mm_min, 0) - 1) AS irr_mm
FROM lists, ranges s
