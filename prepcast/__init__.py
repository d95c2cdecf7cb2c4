"""Demand forecasting and kitchen production planning on Spark.

The package turns point-of-sale lines and recipes into ingredient demand per
ten-minute slot, forecasts the coming week from same-weekday history, damps the
planning coefficient outside opening hours and works out how much to cook, top
up and carry over. Every operator takes and returns DataFrames and handles all
stores at once; stores and product groups are key columns, never driver loops.

Layout:

* ``sources``   -- table readers, till-feed validation, store-hours parsing, sinks
* ``functions`` -- column expressions shared by operators (slots, batches, factors)
* ``operators`` -- recipes, demand, seasonal statistics, model and planning steps
* ``plans``     -- end-to-end jobs (model build, production plan) and reports
* ``streaming`` -- Structured Streaming ingest, slot demand and live cook orders
* ``jobs``      -- one runnable job per named query, taking ``(spark, data_dir)``
"""

from prepcast.settings import Settings

__all__ = ["Settings"]
