"""DataFrame-to-DataFrame operators of the forecasting and planning jobs."""
