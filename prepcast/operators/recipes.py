"""Recipes: ingredient units per menu item and product group.

A running campaign replaces an item's whole regular recipe. Recipe tables are
small dimensions whose size depends on the menu, never on sales, so the
effective recipe map is joined to sales by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepcast.sqltext import with_steps

RECIPE_COLUMNS = ["item_id", "ingredient_id", "product_group", "qty"]


def recipe_totals(lines: DataFrame) -> DataFrame:
    """Sum recipe lines per item and ingredient; a null quantity counts 0."""
    return lines.groupBy("item_id", "ingredient_id").agg(
        F.sum(F.coalesce("qty_e", F.lit(0))).cast("long").alias("qty_e"),
        F.sum(F.coalesce("qty_t", F.lit(0))).cast("long").alias("qty_t"),
    )


def campaign_items(campaign: DataFrame) -> DataFrame:
    """Items that a running campaign replaces (rows with a null item replace nothing)."""
    return campaign.select("item_id").where(F.col("item_id").isNotNull()).distinct()


def menu_without_campaign(menu: DataFrame, campaign: DataFrame) -> DataFrame:
    """Regular recipe lines of items no campaign replaces.

    An anti join, not ``NOT IN``: a null campaign item must not remove the
    whole menu.
    """
    return menu.join(F.broadcast(campaign_items(campaign)), "item_id", "left_anti").select(*menu.columns)


def recipe_map(menu: DataFrame, campaign: DataFrame, groups=("E", "T")) -> DataFrame:
    """Effective recipe in long form: ``(item_id, ingredient_id, product_group, qty)``.

    Campaign totals are unioned with the totals of the remaining menu items;
    the branches share no item. Each (item, ingredient) gives one row per
    product group, zeros kept.
    """
    cols = ["item_id", "ingredient_id", "qty_e", "qty_t"]
    regular = recipe_totals(menu_without_campaign(menu, campaign).select(*cols))
    promoted = recipe_totals(campaign.where(F.col("item_id").isNotNull()).select(*cols))
    wide = regular.unionByName(promoted)
    value_cols = [f"qty_{g.lower()}" for g in groups]
    return wide.select(
        "item_id",
        "ingredient_id",
        F.inline(
            F.array(*[F.struct(F.lit(g).alias("product_group"), F.col(c).alias("qty"))
                      for g, c in zip(groups, value_cols)])
        ),
    )


# Reference SQL ---------------------------------------------------------------

RECIPE_MAP_STEP = ("recipes", """
SELECT item_id, ingredient_id, g.product_group,
       CASE g.product_group WHEN 'E' THEN qty_e ELSE qty_t END AS qty
FROM (
  SELECT item_id, ingredient_id,
         CAST(SUM(COALESCE(qty_e, 0)) AS BIGINT) AS qty_e,
         CAST(SUM(COALESCE(qty_t, 0)) AS BIGINT) AS qty_t
  FROM (
    SELECT item_id, ingredient_id, qty_e, qty_t FROM menu_lines
    WHERE item_id NOT IN (SELECT item_id FROM campaign_lines WHERE item_id IS NOT NULL)
    UNION ALL
    SELECT item_id, ingredient_id, qty_e, qty_t FROM campaign_lines WHERE item_id IS NOT NULL
  ) u
  GROUP BY item_id, ingredient_id
) w, (VALUES ('E'), ('T')) g(product_group)
""")

RECIPE_ITEMS_STEP = ("recipe_items", """
SELECT item_id FROM menu_lines WHERE item_id IS NOT NULL
UNION
SELECT item_id FROM campaign_lines WHERE item_id IS NOT NULL
""")

RECIPE_TOTALS_SQL = with_steps([], """
SELECT item_id, ingredient_id,
       CAST(SUM(COALESCE(qty_e, 0)) AS BIGINT) AS qty_e,
       CAST(SUM(COALESCE(qty_t, 0)) AS BIGINT) AS qty_t
FROM menu_lines GROUP BY item_id, ingredient_id
""")

MENU_WITHOUT_CAMPAIGN_SQL = with_steps([], """
SELECT m.* FROM menu_lines m
WHERE NOT EXISTS (SELECT 1 FROM campaign_lines c WHERE c.item_id = m.item_id)
""")

RECIPE_MAP_SQL = with_steps([RECIPE_MAP_STEP], "SELECT * FROM recipes")
