"""DataFrame -> DataFrame operators: cleaning, enrichment, time series, quality, reshaping, ML prep."""
