"""What every store has to order for the coming week.

The forecast knows product groups, not ingredients. Each store's own sales
before the target week give the mix of ingredients behind a group, and the
forecast is shared out by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepcast.functions.columns import as_date
from prepcast.operators.demand import STI_STEP
from prepcast.operators.seasonal import SEASONAL_STEPS
from prepcast.sqltext import with_steps


def ingredient_order_list(forecast: DataFrame, ingredient_lines: DataFrame, ingredients: DataFrame,
                          target_week) -> DataFrame:
    """Units to order per store, product group and ingredient, rounded up.

    ``forecast`` holds the target week's slot forecasts, ``ingredient_lines`` the
    sales expanded into recipe rows; only those dated before ``target_week`` set
    the mix. Products are decimals, so they are exact however much a store sells.
    An ingredient missing from ``ingredients`` has no code and label.
    """
    group = ["store_id", "product_group"]
    need = forecast.groupBy(*group).agg(F.sum("forecast_tenths").alias("_need"))
    mix = (
        ingredient_lines.where(F.col("business_date") < as_date(target_week))
        .groupBy(*group, "ingredient_id")
        .agg(F.sum("qty").alias("_usage"))
        .where(F.col("_usage") > 0)
        .withColumn("_total", F.sum("_usage").over(Window.partitionBy(*group)))
    )
    shared = mix.join(need, group, "left").withColumn("_need", F.coalesce("_need", F.lit(0)).cast("decimal(19,0)"))
    units = F.expr("(_need * cast(_usage as decimal(18,0)) + 10 * _total - 1) div (10 * _total)")
    names = ingredients.select("ingredient_id", "code", "label")
    return shared.withColumn("units", units.cast("long")).join(names, "ingredient_id", "left").select(
        *group, "ingredient_id", "code", "label", "units")


# Reference SQL ---------------------------------------------------------------

INGREDIENT_ORDER_LIST_SQL = with_steps([*SEASONAL_STEPS, STI_STEP, ("need", """
SELECT store_id, product_group, SUM(forecast_tenths) AS need FROM forecast
WHERE business_date BETWEEN DATE '2016-05-01' AND DATE '2016-05-07' GROUP BY ALL
"""), ("mix", """
SELECT store_id, product_group, ingredient_id, SUM(qty) AS usage FROM sales_ingredients
WHERE business_date < DATE '2016-05-01' GROUP BY ALL HAVING SUM(qty) > 0
"""), ("totals", """
SELECT store_id, product_group, SUM(usage) AS total FROM mix GROUP BY ALL
""")], """
SELECT m.store_id, m.product_group, m.ingredient_id, i.code, i.label,
       CAST((COALESCE(n.need, 0) * m.usage + 10 * t.total - 1) // (10 * t.total) AS BIGINT) AS units
FROM mix m JOIN totals t ON t.store_id = m.store_id AND t.product_group = m.product_group
LEFT JOIN need n ON n.store_id = m.store_id AND n.product_group = m.product_group
LEFT JOIN ingredients i ON i.ingredient_id = m.ingredient_id
""")
