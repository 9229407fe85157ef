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
)
SELECT * EXCLUDE (was_masked) FROM features
