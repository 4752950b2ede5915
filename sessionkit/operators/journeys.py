"""What visitors do one after the other: views that lead to purchases, ordered funnels, abandoned carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionkit.config import CONVERSION_EVENT, UNKNOWN_PRODUCT
from sessionkit.operators.asof import nearest

FUNNEL_WINDOW_SECONDS = 7 * 86_400


def credit_purchases_to_views(events: DataFrame) -> DataFrame:
    """Every purchase row with the time and session of the visitor's last earlier view of the item.

    The view may be any time ago and in any session; without one, or without an item, both are NULL.
    Only views of items that their visitor bought are sorted: the others are left out by a join on the
    purchases, which are few.
    """
    bought = events.where(F.col("event_type") == CONVERSION_EVENT).select("visitor_id", "item_id", "transaction_id", "event_time")
    pairs = bought.select("visitor_id", "item_id").distinct()
    views = events.where("event_type = 'view'").select("visitor_id", "item_id", "event_time", "session_id")
    views = views.join(pairs, ["visitor_id", "item_id"], "left_semi")
    credited = nearest(bought, views, ["visitor_id", "item_id"], "event_time", "view")
    return credited.select(
        "visitor_id",
        "item_id",
        "transaction_id",
        F.col("event_time").alias("purchase_time"),
        F.col("view.event_time").alias("view_time"),
        F.col("view.session_id").alias("view_session_id"),
    )


def ordered_funnel(events: DataFrame, window_seconds: int = FUNNEL_WINDOW_SECONDS) -> DataFrame:
    """Per day: visitors with a view, those who then used the cart, and those who then bought.

    Each step is strictly later than the one before, and all within ``window_seconds`` of the view; items
    and sessions don't matter. A visitor's events are put in order day by day, so a very active visitor is
    spread over many tasks. One row per visitor and day then tells what the other days need to know: for a
    day's last view the first cart of a later day is the best one, and the first purchase after that cart.
    """
    steps = events.where(F.col("event_type").isin("view", "addtocart", CONVERSION_EVENT))
    steps = steps.select("visitor_id", F.to_date("event_time").alias("event_date"), "event_type", F.unix_micros("event_time").alias("at"))
    earlier = Window.partitionBy("visitor_id", "event_date").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)

    def when(event: str, value: str = "at") -> Column:
        return F.when(F.col("event_type") == event, F.col(value))

    steps = steps.withColumn("seen", F.max(when("view")).over(earlier))  # the last view before this moment
    steps = steps.select(
        "*",
        F.max(when("addtocart", "seen")).over(earlier).alias("carted"),  # the last view with a cart after it
        F.max(when("addtocart")).over(earlier).isNotNull().alias("has_cart"),
    )
    days = steps.groupBy("visitor_id", "event_date").agg(
        F.max(when("view")).alias("last_view"),
        F.max(when("addtocart", "seen")).alias("last_carted_view"),
        F.min(when("addtocart")).alias("cart"),
        F.min(when(CONVERSION_EVENT)).alias("purchase"),
        F.min(F.when(F.col("has_cart"), when(CONVERSION_EVENT))).alias("cart_purchase"),
        F.min(when("addtocart") - F.col("seen")).alias("to_cart"),
        F.min(when(CONVERSION_EVENT) - F.col("carted")).alias("to_purchase"),
    )
    later = Window.partitionBy("visitor_id").orderBy(F.desc("event_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", F.min("cart").over(later).alias("next_cart"), F.min("purchase").over(later).alias("next_purchase"))
    bought = F.when(F.col("cart").isNotNull(), F.coalesce("cart_purchase", "next_purchase"))
    days = days.withColumn("next_cart_purchase", F.min(bought).over(later)).where("last_view IS NOT NULL")

    def in_time(*micros: Column) -> Column:
        return F.count_if((F.least(*micros) <= window_seconds * 1_000_000) & F.col("visitor_id").isNotNull())

    last = F.col("last_view")
    return days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("viewers"),
        in_time(F.col("to_cart"), F.col("next_cart") - last).alias("carted"),
        in_time(
            F.col("to_purchase"), F.col("next_purchase") - F.col("last_carted_view"), F.col("next_cart_purchase") - last
        ).alias("bought"),
    )


def abandoned_carts(events: DataFrame, names: DataFrame) -> DataFrame:
    """Items that visitors put in the cart and didn't buy at that time or later, with their names.

    ``names`` has unique ``item_id`` and their ``product_name``; items without one are 'Unknown Product'.
    """
    def latest(event: str) -> Column:
        return F.max(F.when(F.col("event_type") == event, F.col("event_time")))

    last = events.where(F.col("item_id").isNotNull() & F.col("event_type").isin("addtocart", CONVERSION_EVENT))
    last = last.groupBy("visitor_id", "item_id").agg(latest("addtocart").alias("last_cart_time"), latest(CONVERSION_EVENT).alias("bought"))
    left = last.where("last_cart_time IS NOT NULL AND (bought IS NULL OR bought < last_cart_time)")
    name = F.coalesce("product_name", F.lit(UNKNOWN_PRODUCT)).alias("product_name")
    return left.join(names, "item_id", "left").select("visitor_id", "item_id", name, "last_cart_time")
