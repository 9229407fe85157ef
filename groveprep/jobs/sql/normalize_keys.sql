SELECT strftime(date, '%Y-%m-%d') AS date, CAST(plot_id AS VARCHAR) AS plot_id,
       CAST(field_id AS VARCHAR) AS field_id, CAST(treatment AS VARCHAR) AS treatment, irr_mm
FROM irrigation
