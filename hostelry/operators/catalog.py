"""Guest-facing catalog views: search, stock levels, offer validity and event attendance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_midnight
from ..session import checkpointed

TEXT_SEARCH_CHANNELS = ("dining", "travel")
CATEGORY_CHANNELS = ("shop", "offers")
FEATURED_CHANNELS = ("events",)

MILLIS_PER_DAY = 86_400_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_MINUTE = 60_000


def search_catalog(items: DataFrame, query: str = "", category: str = "all",
                   featured_only: bool = False) -> DataFrame:
    """Text search for menu and travel, category filter for shop and offers, featured flag for events."""
    ch = F.col("channel")
    q = query.lower()
    text_hit = (F.coalesce(F.lower(F.col("name")).contains(F.lit(q)), F.lit(False))
                | F.coalesce(F.lower(F.col("description")).contains(F.lit(q)), F.lit(False)))
    in_category = F.lit(True) if category == "all" else F.coalesce(F.col("category") == F.lit(category),
                                                                  F.lit(False))
    featured = F.coalesce(F.col("featured"), F.lit(False)) if featured_only else F.lit(True)
    keep = (F.when(ch.isin(*TEXT_SEARCH_CHANNELS), text_hit & in_category)
            .when(ch.isin(*CATEGORY_CHANNELS), in_category)
            .when(ch.isin(*FEATURED_CHANNELS), featured)
            .otherwise(F.lit(False)))
    return items.where(keep).select("id", "channel")


def stock_levels(items: DataFrame) -> DataFrame:
    """Availability as a percentage of its maximum with a four-level label."""
    stocked = items.where(F.col("availability").isNotNull() & F.col("max_availability").isNotNull())
    pct = F.when(F.col("max_availability") != 0,
                 F.lit(100.0) * F.col("availability") / F.col("max_availability"))
    df = stocked.select("id", pct.alias("pct"))
    level = (F.when(F.col("pct").isNull(), F.lit("good")).when(F.col("pct") == 0, F.lit("out"))
             .when(F.col("pct") < 25, F.lit("low")).when(F.col("pct") < 50, F.lit("medium"))
             .otherwise(F.lit("good")))
    return df.select("id", "pct", level.alias("level"))


def offer_validity(items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Offer validity at ``as_of`` and the floored time left until each offer ends."""
    offers = items.where(F.col("offer").isNotNull())
    valid = F.coalesce(utc_midnight("offer.valid_until") > F.lit(as_of), F.lit(False))
    left = F.unix_millis("offer.ends_at") - F.lit(int(as_of.timestamp() * 1000))
    running = left > 0
    return offers.select(
        "id", F.col("offer.code").alias("code"), valid.alias("valid"),
        F.when(running, F.floor(left / MILLIS_PER_DAY)).cast("long").alias("days"),
        F.when(running, F.pmod(F.floor(left / MILLIS_PER_HOUR), F.lit(24))).cast("long").alias("hours"),
        F.when(running, F.pmod(F.floor(left / MILLIS_PER_MINUTE), F.lit(60))).cast("long").alias("minutes"))


def event_attendance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Tickets sold, seats left and fill rate per hotel event."""
    events = items.where(F.col("channel") == "events").select(F.col("id").alias("event_id"), "event_date",
                                                              "capacity")
    sold = (orders.where((F.col("channel") == "events") & ~F.col("status").eqNullSafe(F.lit("cancelled")))
            .select(F.explode("lines").alias("l"))
            .groupBy(F.col("l.item_id").alias("_item")).agg(F.sum("l.quantity").alias("_sold")))
    j = events.join(sold, F.col("event_id") == F.col("_item"), "left")
    s = F.coalesce(F.col("_sold"), F.lit(0)).cast("long")
    return j.select("event_id", "event_date", "capacity", s.alias("sold"),
                    (F.col("capacity") - s).cast("long").alias("seats_left"),
                    F.when(F.col("capacity") != 0, s / F.col("capacity")).alias("fill_rate"))


def bought_together(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of items that share baskets: how many, as a share of either item's, and against what chance would give.

    Pairs are made within one order and summed where they arise, so what is shuffled is bounded by the catalog.
    """
    lines = orders.where((F.col("channel") != "rooms") & ~F.col("status").eqNullSafe(F.lit("cancelled"))).select(
        "id", F.explode("lines").alias("line")).where("line.quantity >= 1").select("id", F.col("line.item_id").alias("item"))
    known = lines.join(catalog.select(F.col("id").alias("item")), "item", "left_semi")
    baskets = known.groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    # an item paired with itself stands for the baskets that hold it, and a pair of nothing for all baskets
    pairs = F.flatten(F.transform("items", lambda a: F.transform(F.filter("items", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = checkpointed(baskets.select(F.explode(F.concat(pairs, nothing)).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("baskets")))
    single = counts.where("a = b")
    both = counts.where("a < b").join(single.select("a", F.col("baskets").alias("_with_a")), "a").join(
        single.select("b", F.col("baskets").alias("_with_b")), "b").crossJoin(counts.where("a is null").select(F.col("baskets").alias("_all")))
    return both.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "baskets", (F.col("baskets") / F.col("_with_a")).alias("share_a"),
                       (F.col("baskets") / F.col("_with_b")).alias("share_b"),
                       (F.col("baskets").cast("double") * F.col("_all") / (F.col("_with_a").cast("double") * F.col("_with_b"))).alias("lift"))
