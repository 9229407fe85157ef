WITH days AS (
    SELECT field_id, date, avg(precip_mm) FILTER (NOT isnan(precip_mm)) AS precip_mm, avg(eto_mm) FILTER (NOT isnan(eto_mm)) AS eto_mm
    FROM daily_meteo
    GROUP BY field_id, date
),
months AS (
    SELECT field_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(precip_mm) AS precip_mm, sum(eto_mm) AS eto_mm,
           count(*) FILTER (precip_mm IS NOT NULL AND eto_mm IS NOT NULL) AS n_days
    FROM days
    GROUP BY ALL
),
plots AS (SELECT DISTINCT plot_id, field_id, treatment FROM irrigation),
watered AS (
    SELECT p.plot_id, p.field_id, p.treatment, m.month, m.precip_mm, m.eto_mm, m.n_days,
           coalesce((SELECT sum(i.irr_mm) FILTER (NOT isnan(i.irr_mm)) FROM irrigation i
                     WHERE i.plot_id = p.plot_id AND i.field_id = p.field_id AND i.treatment = p.treatment
                       AND date_trunc('month', i.date) = m.month), 0) AS irr_mm
    FROM plots p
    JOIN months m ON m.field_id = p.field_id
)
SELECT plot_id, field_id, treatment, month, irr_mm, precip_mm, eto_mm, n_days,
       CASE WHEN eto_mm <> 0 THEN (irr_mm + precip_mm) / eto_mm END AS supply_ratio
FROM watered
