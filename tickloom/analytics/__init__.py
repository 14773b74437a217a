"""Reports on stored ticks: data quality, resampling, indicators, risk, charts and sketches."""
