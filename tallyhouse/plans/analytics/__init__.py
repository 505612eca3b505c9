"""Reports, estimates and forecasts on top of the Silver, Gold and star schema tables."""
