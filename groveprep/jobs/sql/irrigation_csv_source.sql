SELECT date, plot_id, field_id, treatment, irr_mm FROM irrigation
