"""Models trained on stored events: baselines, regression, clustering, forecasts and a classifier."""
