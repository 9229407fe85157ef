WITH days AS (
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
    rollup AS (
        SELECT p.tree_id, p.date, max(p.treatment) AS treatment, max(p.field_id) AS field_id, max(t.plot_id) AS plot_id,
               avg(p.vmc_10) AS vmc_10, avg(p.vmc_30) AS vmc_30, avg(p.vmc_50) AS vmc_50, avg(p.vmc_70) AS vmc_70,
               avg(m.temp) AS temp, avg(m.precip_mm) AS precip_mm, avg(m.eto_mm) AS eto_mm
        FROM probe p
        LEFT JOIN trees t ON t.tree_id = p.tree_id
        LEFT JOIN daily_meteo m ON m.date = p.date AND m.field_id = TRY_CAST(p.field_id AS BIGINT)
        GROUP BY p.tree_id, p.date
    )
    SELECT * FROM rollup
),
codes AS (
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
    rollup AS (
        SELECT p.tree_id, p.date, max(p.treatment) AS treatment, max(p.field_id) AS field_id, max(t.plot_id) AS plot_id,
               avg(p.vmc_10) AS vmc_10, avg(p.vmc_30) AS vmc_30, avg(p.vmc_50) AS vmc_50, avg(p.vmc_70) AS vmc_70,
               avg(m.temp) AS temp, avg(m.precip_mm) AS precip_mm, avg(m.eto_mm) AS eto_mm
        FROM probe p
        LEFT JOIN trees t ON t.tree_id = p.tree_id
        LEFT JOIN daily_meteo m ON m.date = p.date AND m.field_id = TRY_CAST(p.field_id AS BIGINT)
        GROUP BY p.tree_id, p.date
    ),
    labels AS (
        SELECT DISTINCT CAST(date AS DATE) AS date, tree_id, avg_swp, CAST(treatment AS VARCHAR) AS treatment FROM tree_swp
    ),
    withirr AS (
        SELECT r.*, coalesce(i.irr_mm, 0.0) AS irr_mm
        FROM rollup r
        LEFT JOIN irrigation i ON i.date = r.date AND i.plot_id = r.plot_id
             AND i.treatment = TRY_CAST(r.treatment AS INTEGER) AND i.field_id = TRY_CAST(r.field_id AS BIGINT)
    ),
    features AS (
        SELECT w.tree_id, w.date, w.treatment, w.field_id, w.plot_id, w.vmc_10, w.vmc_30, w.vmc_50, w.vmc_70,
               w.temp, w.precip_mm, w.eto_mm, w.irr_mm,
               CASE WHEN l.avg_swp < -2.0 THEN NULL ELSE l.avg_swp END AS avg_swp,
               CASE WHEN l.avg_swp < -2.0 THEN 1 ELSE 0 END AS was_masked
        FROM withirr w
        LEFT JOIN labels l ON l.date = w.date AND l.tree_id = w.tree_id AND l.treatment = w.treatment
    ),
    bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM features WHERE avg_swp IS NOT NULL),
    trimmed AS (
        SELECT f.* EXCLUDE (was_masked), month(f.date) AS month, year(f.date) AS year
        FROM features f, bounds b
        WHERE CAST(f.date AS TIMESTAMP) >= CAST(b.lo AS TIMESTAMP) - INTERVAL 120 HOUR AND f.date <= b.hi
    ),
    prepared AS (SELECT *, tree_id || '_' || CAST(year AS VARCHAR) AS composite_group_id FROM trimmed),
    firsts AS (
        SELECT 'composite_group_id' AS "column", composite_group_id AS value, min((tree_id, date)) AS first FROM prepared GROUP BY 2
        UNION ALL
        SELECT 'treatment' AS "column", treatment AS value, min((tree_id, date)) AS first FROM prepared GROUP BY 2
    )
    SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY first) - 1 AS code FROM firsts
),
fitted AS (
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
    rollup AS (
        SELECT p.tree_id, p.date, max(p.treatment) AS treatment, max(p.field_id) AS field_id, max(t.plot_id) AS plot_id,
               avg(p.vmc_10) AS vmc_10, avg(p.vmc_30) AS vmc_30, avg(p.vmc_50) AS vmc_50, avg(p.vmc_70) AS vmc_70,
               avg(m.temp) AS temp, avg(m.precip_mm) AS precip_mm, avg(m.eto_mm) AS eto_mm
        FROM probe p
        LEFT JOIN trees t ON t.tree_id = p.tree_id
        LEFT JOIN daily_meteo m ON m.date = p.date AND m.field_id = TRY_CAST(p.field_id AS BIGINT)
        GROUP BY p.tree_id, p.date
    ),
    labels AS (
        SELECT DISTINCT CAST(date AS DATE) AS date, tree_id, avg_swp, CAST(treatment AS VARCHAR) AS treatment FROM tree_swp
    ),
    withirr AS (
        SELECT r.*, coalesce(i.irr_mm, 0.0) AS irr_mm
        FROM rollup r
        LEFT JOIN irrigation i ON i.date = r.date AND i.plot_id = r.plot_id
             AND i.treatment = TRY_CAST(r.treatment AS INTEGER) AND i.field_id = TRY_CAST(r.field_id AS BIGINT)
    ),
    features AS (
        SELECT w.tree_id, w.date, w.treatment, w.field_id, w.plot_id, w.vmc_10, w.vmc_30, w.vmc_50, w.vmc_70,
               w.temp, w.precip_mm, w.eto_mm, w.irr_mm,
               CASE WHEN l.avg_swp < -2.0 THEN NULL ELSE l.avg_swp END AS avg_swp,
               CASE WHEN l.avg_swp < -2.0 THEN 1 ELSE 0 END AS was_masked
        FROM withirr w
        LEFT JOIN labels l ON l.date = w.date AND l.tree_id = w.tree_id AND l.treatment = w.treatment
    ),
    bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM features WHERE avg_swp IS NOT NULL),
    trimmed AS (
        SELECT f.* EXCLUDE (was_masked), month(f.date) AS month, year(f.date) AS year
        FROM features f, bounds b
        WHERE CAST(f.date AS TIMESTAMP) >= CAST(b.lo AS TIMESTAMP) - INTERVAL 120 HOUR AND f.date <= b.hi
    ),
    prepared AS (SELECT *, tree_id || '_' || CAST(year AS VARCHAR) AS composite_group_id FROM trimmed),
    split AS (
        SELECT *, 'train' AS split FROM prepared WHERE CAST(date AS TIMESTAMP) <= TIMESTAMP '2010-07-01 00:00:00'
        UNION ALL
        SELECT *, 'val' AS split FROM prepared WHERE CAST(date AS TIMESTAMP) > TIMESTAMP '2010-07-01 00:00:00'
        UNION ALL
        SELECT *, 'test' AS split FROM prepared WHERE CAST(date AS TIMESTAMP) > TIMESTAMP '2010-07-01 00:00:00'
    ),
    fit AS (
        SELECT 'vmc_10' AS "column", CAST(min(vmc_10) AS DOUBLE) AS min, CAST(max(vmc_10) AS DOUBLE) AS max, count(*) > count(vmc_10) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'vmc_30' AS "column", CAST(min(vmc_30) AS DOUBLE) AS min, CAST(max(vmc_30) AS DOUBLE) AS max, count(*) > count(vmc_30) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'vmc_50' AS "column", CAST(min(vmc_50) AS DOUBLE) AS min, CAST(max(vmc_50) AS DOUBLE) AS max, count(*) > count(vmc_50) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'vmc_70' AS "column", CAST(min(vmc_70) AS DOUBLE) AS min, CAST(max(vmc_70) AS DOUBLE) AS max, count(*) > count(vmc_70) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'temp' AS "column", CAST(min(temp) AS DOUBLE) AS min, CAST(max(temp) AS DOUBLE) AS max, count(*) > count(temp) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'avg_swp' AS "column", CAST(min(avg_swp) AS DOUBLE) AS min, CAST(max(avg_swp) AS DOUBLE) AS max, count(*) > count(avg_swp) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'precip_mm' AS "column", CAST(min(precip_mm) AS DOUBLE) AS min, CAST(max(precip_mm) AS DOUBLE) AS max, count(*) > count(precip_mm) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'eto_mm' AS "column", CAST(min(eto_mm) AS DOUBLE) AS min, CAST(max(eto_mm) AS DOUBLE) AS max, count(*) > count(eto_mm) AS has_nulls FROM split WHERE split = 'train'
        UNION ALL SELECT 'irr_mm' AS "column", CAST(min(irr_mm) AS DOUBLE) AS min, CAST(max(irr_mm) AS DOUBLE) AS max, count(*) > count(irr_mm) AS has_nulls FROM split WHERE split = 'train'
    )
    SELECT * FROM fit
),
ranges AS (
    SELECT max(min) FILTER ("column" = 'vmc_10') AS vmc_10_min, max(max) FILTER ("column" = 'vmc_10') AS vmc_10_max, max(min) FILTER ("column" = 'vmc_30') AS vmc_30_min, max(max) FILTER ("column" = 'vmc_30') AS vmc_30_max, max(min) FILTER ("column" = 'vmc_50') AS vmc_50_min, max(max) FILTER ("column" = 'vmc_50') AS vmc_50_max, max(min) FILTER ("column" = 'vmc_70') AS vmc_70_min, max(max) FILTER ("column" = 'vmc_70') AS vmc_70_max, max(min) FILTER ("column" = 'temp') AS temp_min, max(max) FILTER ("column" = 'temp') AS temp_max, max(min) FILTER ("column" = 'precip_mm') AS precip_mm_min, max(max) FILTER ("column" = 'precip_mm') AS precip_mm_max, max(min) FILTER ("column" = 'eto_mm') AS eto_mm_min, max(max) FILTER ("column" = 'eto_mm') AS eto_mm_max, max(min) FILTER ("column" = 'irr_mm') AS irr_mm_min, max(max) FILTER ("column" = 'irr_mm') AS irr_mm_max
    FROM fitted
),
watered AS (
    SELECT d.*, coalesce((SELECT sum(i.irr_mm) FROM irrigation i
                          WHERE i.date = d.date AND i.plot_id = d.plot_id AND i.treatment = TRY_CAST(d.treatment AS BIGINT)
                            AND i.field_id = TRY_CAST(d.field_id AS BIGINT)), 0) AS irr_mm,
           month(d.date) AS month, year(d.date) AS year
    FROM days d
)
SELECT w.tree_id, w.date, t.code AS treatment, w.field_id, w.plot_id, 2.0 * (vmc_10 - s.vmc_10_min) / nullif(s.vmc_10_max - s.vmc_10_min, 0) - 1 AS vmc_10, 2.0 * (vmc_30 - s.vmc_30_min) / nullif(s.vmc_30_max - s.vmc_30_min, 0) - 1 AS vmc_30, 2.0 * (vmc_50 - s.vmc_50_min) / nullif(s.vmc_50_max - s.vmc_50_min, 0) - 1 AS vmc_50, 2.0 * (vmc_70 - s.vmc_70_min) / nullif(s.vmc_70_max - s.vmc_70_min, 0) - 1 AS vmc_70, 2.0 * (temp - s.temp_min) / nullif(s.temp_max - s.temp_min, 0) - 1 AS temp, 2.0 * (precip_mm - s.precip_mm_min) / nullif(s.precip_mm_max - s.precip_mm_min, 0) - 1 AS precip_mm, 2.0 * (eto_mm - s.eto_mm_min) / nullif(s.eto_mm_max - s.eto_mm_min, 0) - 1 AS eto_mm, 2.0 * (irr_mm - s.irr_mm_min) / nullif(s.irr_mm_max - s.irr_mm_min, 0) - 1 AS irr_mm, w.month, w.year,
       g.code AS composite_group_id, row_number() OVER (PARTITION BY w.tree_id, w.year ORDER BY w.date) - 1 AS time_idx
FROM watered w
CROSS JOIN ranges s
LEFT JOIN codes t ON t."column" = 'treatment' AND t.value = w.treatment
LEFT JOIN codes g ON g."column" = 'composite_group_id' AND g.value = w.tree_id || '_' || w.year
