"""Orders and checkout: cart subtotals, stay quotes, channel pricing, receipts,
checkout validation and promo-code offers.

Orders carry their cart lines as a nested array.  Line prices come from the
catalog by an equi-join on the exploded lines (the catalog is a small
dimension, so adaptive execution broadcasts it once it is measured), then
one aggregation per order puts each order back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import FINE, SUM, dec, nights, redemption, round_half_up
from ..functions.text import error_list, filled, strip_ws
from ..functions.time import local_clock, utc_date, utc_midnight

ROOM = "rooms"


def _prices(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("id").alias("_item"), F.col("price").alias("_price"),
                          F.col("original_price").alias("_list"))


def with_line_totals(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``items`` (sum of line quantities) and ``subtotal`` (price x quantity over known,
    priced items) to every order row.  Empty or NULL line lists give 0 and 0.00."""
    cols = [c for c in orders.columns if c != "lines"]
    # tag each order row before exploding, so its lines regroup into exactly that row; the
    # line array itself does not travel through the shuffle
    tagged = orders.select(F.monotonically_increasing_id().alias("_rid"), F.struct(*cols).alias("_o"),
                           F.col("lines").alias("_lines"))
    exploded = tagged.select("_rid", "_o", F.explode_outer("_lines").alias("_l"))
    priced = exploded.join(_prices(catalog), F.col("_l.item_id") == F.col("_item"), "left")
    # grouping by the row tag and the (functionally dependent) order struct keeps the
    # aggregation hash-based: no per-group "first" buffer that would force a sort
    per_order = priced.groupBy("_rid", "_o").agg(
        F.coalesce(F.sum("_l.quantity"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum(F.col("_price") * F.col("_l.quantity")), dec(0)).cast(SUM).alias("subtotal"))
    return per_order.select("_o.*", "items", "subtotal")


def with_room_rates(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``nights``, ``rate`` and ``list_price`` of the booked room (unknown room: 0 and 0)."""
    rooms = _prices(catalog)
    joined = orders.join(rooms, F.col("room_id") == F.col("_item"), "left")
    known = F.col("_item").isNotNull()
    return joined.select(
        *[orders[c] for c in orders.columns],
        nights("check_in", "check_out").alias("nights"),
        F.when(known, F.coalesce(F.col("_price"), dec(0))).otherwise(dec(0)).cast("decimal(12,2)").alias("rate"),
        F.when(known, F.col("_list")).otherwise(dec(0)).cast("decimal(12,2)").alias("list_price"))


def order_subtotals(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every order with ``subtotal``: room rate x nights for rooms, line subtotal otherwise."""
    rooms = with_room_rates(orders.where(F.col("channel") == ROOM), catalog)
    rooms = rooms.withColumn("subtotal", (F.col("rate") * F.col("nights")).cast(SUM)).drop(
        "nights", "rate", "list_price", "lines")
    others = with_line_totals(orders.where(~F.col("channel").eqNullSafe(F.lit(ROOM))), catalog).drop("items")
    return rooms.unionByName(others)


def order_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Non-cancelled orders with their revenue (the subtotal)."""
    live = orders.where(~F.col("status").eqNullSafe(F.lit("cancelled")))
    return order_subtotals(live, catalog).withColumnRenamed("subtotal", "revenue")


def cart_totals(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    non_room = orders.where(~F.col("channel").eqNullSafe(F.lit(ROOM))).select("id", "lines")
    return with_line_totals(non_room, catalog).select(F.col("id").alias("order_id"), "items", "subtotal")


def stay_quotes(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    stays = with_room_rates(orders.where(F.col("channel") == ROOM)
                            .select("id", "room_id", "check_in", "check_out"), catalog)
    subtotal = (F.col("rate") * F.col("nights")).cast(SUM)
    return stays.select(
        F.col("id").alias("order_id"), "nights",
        subtotal.alias("subtotal"),
        ((F.col("list_price") - F.col("rate")) * F.col("nights")).cast(SUM).alias("savings"),
        round_half_up(subtotal * dec("0.15")).cast(SUM).alias("tax"),
        round_half_up(subtotal / dec(10)).alias("points_preview"))


def price_bookings(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Room bookings: stay subtotal + 15% tax (whole units) + untaxed add-ons - points (cap 15%)."""
    rooms = orders.where(F.col("channel") == ROOM).select(
        "id", "room_id", "check_in", "check_out", "add_on_ids",
        "points", "use_points")
    stays = with_room_rates(rooms, catalog)
    addons = (rooms.select(F.col("id").alias("_order"), F.explode(F.array_distinct("add_on_ids")).alias("_addon"))
              .join(_prices(catalog), F.col("_addon") == F.col("_item"), "inner")
              .groupBy("_order").agg(F.sum("_price").cast(SUM).alias("add_ons")))
    priced = stays.join(addons, F.col("id") == F.col("_order"), "left")
    sub = (F.col("rate") * F.col("nights")).cast(SUM)
    df = priced.select(
        F.col("id").alias("order_id"), sub.alias("sub"),
        round_half_up(sub * dec("0.15")).cast(SUM).alias("tax"),
        F.coalesce(F.col("add_ons"), dec(0)).cast(SUM).alias("add_ons"),
        redemption("points", "use_points", "0.15", sub).alias("exact"))
    df = df.withColumn("discount", F.col("exact").cast(SUM))
    total = (F.col("sub") + F.col("tax") + F.col("add_ons") - F.col("discount")).cast(SUM)
    return df.select("*", total.alias("total")).select(
        "order_id", "sub", "tax", "add_ons", "discount", "total",
        F.floor(F.col("exact") * dec(100)).cast("long").alias("points_used"),
        round_half_up(F.col("total") / dec(10)).alias("points_earned"))


def _channel_subtotals(orders: DataFrame, catalog: DataFrame, channel: str, extra: list[str]) -> DataFrame:
    subset = orders.where(F.col("channel") == F.lit(channel)).select("id", "lines", "points", "use_points", *extra)
    return with_line_totals(subset, catalog).withColumnRenamed("subtotal", "sub")


# Each channel's charges as column expressions over an order row with its subtotal ``sub``.

def dining_parts(sub: Column) -> dict[str, Column]:
    """Dining: 8% tax, 5 room-service fee, tip (amount, else percent of sub + tax + fee), points cap 20%."""
    tax = (sub * dec("0.08")).cast(FINE)
    fee = F.when(F.col("order_type") == "room_service", dec(5)).otherwise(dec(0)).cast(FINE)
    pct = F.coalesce(F.col("tip_percent"), F.lit(0)).cast("decimal(10,0)") / dec(100)
    tip = F.coalesce(F.col("tip_amount").cast(FINE), (pct * (sub + tax + fee)).cast(FINE))
    discount = redemption("points", "use_points", "0.20", sub)
    return {"tax": tax, "fee": fee, "tip": tip, "discount": discount,
            "total": (sub + tax + fee + tip - discount).cast(FINE)}


def event_parts(sub: Column) -> dict[str, Column]:
    """Events: 5% service fee and 8% tax on the subtotal, points cap 15%; tiers are not charged."""
    fee = (sub * dec("0.05")).cast(FINE)
    tax = (sub * dec("0.08")).cast(FINE)
    discount = redemption("points", "use_points", "0.15", sub)
    return {"fee": fee, "tax": tax, "discount": discount, "total": (sub + fee + tax - discount).cast(FINE)}


# Shipping charge by method, and delivery days by method.
SHIPPING_FEES = {"express": "15", "overnight": "25"}
DELIVERY_DAYS = {"standard": 5, "express": 2, "overnight": 1, "pickup": 1}
FREE_SHIPPING_FROM = "100"


def shop_parts(sub: Column) -> dict[str, Column]:
    """Shop: 8% tax, shipping by method (free for every method from 100), points cap 20%."""
    method = F.col("shipping_method")
    fee = dec(0)
    for name, amount in SHIPPING_FEES.items():
        fee = F.when(method == name, dec(amount)).otherwise(fee)
    shipping = F.when(sub >= dec(FREE_SHIPPING_FROM), dec(0)).otherwise(fee).cast(FINE)
    tax = (sub * dec("0.08")).cast(FINE)
    discount = redemption("points", "use_points", "0.20", sub)
    days = F.lit(None).cast("int")
    for name, n in DELIVERY_DAYS.items():
        days = F.when(method == name, F.lit(n)).otherwise(days)
    return {"tax": tax, "shipping": shipping, "discount": discount,
            "total": (sub + tax + shipping - discount).cast(FINE),
            "delivery_date": F.date_add(utc_date("placed_at"), days)}


def travel_parts(sub: Column) -> dict[str, Column]:
    """Travel: insurance 8% of sub and photos 75 (optional), 8% tax on everything, points cap 20%."""
    add_ons = (F.when(F.coalesce(F.col("insurance"), F.lit(False)), sub * dec("0.08")).otherwise(dec(0))
               + F.when(F.coalesce(F.col("photo_package"), F.lit(False)), dec(75)).otherwise(dec(0))).cast(FINE)
    tax = ((sub + add_ons) * dec("0.08")).cast(FINE)
    discount = redemption("points", "use_points", "0.20", sub)
    return {"add_ons": add_ons, "tax": tax, "discount": discount,
            "total": (sub + add_ons + tax - discount).cast(FINE)}


CHANNEL_PARTS = {"dining": dining_parts, "events": event_parts, "shop": shop_parts, "travel": travel_parts}
CHANNEL_COLUMNS = {"dining": ["order_type", "tip_amount", "tip_percent"], "events": [],
                   "shop": ["shipping_method", "placed_at"], "travel": ["insurance", "photo_package"]}


def _price_channel(orders: DataFrame, catalog: DataFrame, channel: str, outputs: list[str]) -> DataFrame:
    df = _channel_subtotals(orders, catalog, channel, CHANNEL_COLUMNS[channel])
    parts = CHANNEL_PARTS[channel](F.col("sub"))
    return df.select(F.col("id").alias("order_id"), F.col("sub").cast(FINE).alias("sub"),
                     *[parts[o].alias(o) for o in outputs])


def price_dining(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Dining: sub + 8% tax + 5 for room service + tip - points (cap 20%), unrounded."""
    return _price_channel(orders, catalog, "dining", ["tax", "fee", "tip", "discount", "total"])


def price_event_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Event tickets: sub + 5% fee + 8% tax (both on sub) - points (cap 15%); tiers are not charged."""
    return _price_channel(orders, catalog, "events", ["fee", "tax", "discount", "total"])


def price_shop_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Shop: sub + 8% tax + shipping (free from 100) - points (cap 20%), and the delivery date."""
    return _price_channel(orders, catalog, "shop", ["tax", "shipping", "discount", "total", "delivery_date"])


def price_travel_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Travel: (sub + insurance 8% of sub + photos 75) x 1.08 - points (cap 20%)."""
    return _price_channel(orders, catalog, "travel", ["add_ons", "tax", "discount", "total"])


def checkout_totals(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """(order_id, total) of every order of every channel.

    All cart channels share one line-total pass; each row then takes its channel's
    formula.  Room bookings are priced by ``price_bookings``.
    """
    cols = sorted({c for cs in CHANNEL_COLUMNS.values() for c in cs})
    carts = orders.where(F.col("channel").isin(*CHANNEL_PARTS)).select("id", "channel", "lines", "points",
                                                                        "use_points", *cols)
    priced = with_line_totals(carts, catalog)
    total = F.lit(None).cast(FINE)
    for channel, parts in CHANNEL_PARTS.items():
        total = F.when(F.col("channel") == channel, parts(F.col("subtotal"))["total"]).otherwise(total)
    carts_total = priced.select(F.col("id").alias("order_id"), total.alias("total"))
    rooms_total = price_bookings(orders, catalog).select("order_id", F.col("total").cast(FINE).alias("total"))
    return carts_total.unionByName(rooms_total)


# Receipt code prefix and the number of trailing epoch-millisecond digits, per channel.
RECEIPT_CODES = {"rooms": ("SH", 8), "dining": ("SH", 6), "shop": ("SH", 6), "events": ("EVT", 6),
                 "travel": ("TRV", 6)}


def order_receipts(orders: DataFrame) -> DataFrame:
    millis = F.unix_millis("placed_at").cast("string")
    code = F.lit(None).cast("string")
    for channel, (prefix, digits) in RECEIPT_CODES.items():
        code = F.when(F.col("channel") == channel, F.concat(F.lit(prefix), F.right(millis, F.lit(digits)))
                      ).otherwise(code)
    return orders.select(F.col("id").alias("order_id"), "channel", code.alias("receipt_code"),
                         F.when(F.col("payment_method") == "card", F.col("card_last4")).alias("card_last4"))


def checkout_errors(orders: DataFrame) -> Column:
    """Missing checkout fields by channel, in display order."""
    ch = F.col("channel")
    carted = ch.isin("shop", "events", "travel")
    shop = ch == "shop"
    return error_list(
        ("first_name", ~filled("contact.first_name")),
        ("last_name", ~filled("contact.last_name")),
        ("email", ~filled("contact.email")),
        ("phone", ~filled("contact.phone")),
        ("room_number", (ch == "dining") & F.col("order_type").eqNullSafe(F.lit("room_service")) & ~filled("room_number")),
        ("street", shop & ~filled("address.street")),
        ("city", shop & ~filled("address.city")),
        ("state", shop & ~filled("address.state")),
        ("zip", shop & ~filled("address.zip")),
        ("cart", carted & ~(F.coalesce(F.size("lines"), F.lit(0)) > 0)),
        ("card", carted & F.col("payment_method").eqNullSafe(F.lit("card"))
         & ~F.coalesce(F.col("card_complete"), F.lit(False))),
    )


def validate_checkouts(orders: DataFrame) -> DataFrame:
    errors = checkout_errors(orders)
    return orders.select(F.col("id").alias("order_id"), errors.alias("errors")).select(
        "order_id", (F.size("errors") == 0).alias("valid"), "errors")


def apply_offers(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each promo code to a catalog offer and compute its effect."""
    coded = orders.where(F.col("promo_code").isNotNull())
    priced = order_subtotals(coded.select("id", "channel", "status", "placed_at", "promo_code", "room_id",
                                          "check_in", "check_out", "lines"), catalog)
    offers = (catalog.where(F.col("offer").isNotNull())
              .select(F.lower(strip_ws("offer.code")).alias("_code"), F.col("id").alias("offer_id"),
                      F.col("category").alias("_category"), F.col("offer").alias("_offer")))
    # one offer per code: the lowest id
    offers = offers.groupBy("_code").agg(F.min_by(F.struct("offer_id", "_category", "_offer"),
                                                  F.col("offer_id")).alias("_m")).select("_code", "_m.*")
    df = priced.join(offers, F.lower(strip_ws("promo_code")) == F.col("_code"), "left")
    o = F.col("_offer")
    expired = ~F.coalesce(F.col("placed_at") < utc_midnight(o.valid_until), F.lit(False))
    reason = (F.when(F.col("offer_id").isNull(), F.lit("unknown_code"))
              .when(~F.coalesce((F.col("_category") == "all") | (F.col("_category") == F.col("channel")),
                                F.lit(False)), F.lit("wrong_category"))
              .when(expired, F.lit("expired"))
              .when(F.col("subtotal") < o.min_spend, F.lit("below_min_spend")))
    kind = o.discount_type
    raw = (F.when(kind == "percentage", F.col("subtotal") * o.discount_value / dec(100))
           .when(kind == "fixed", o.discount_value.cast(FINE)))
    capped = F.when(o.max_discount.isNotNull() & (raw > o.max_discount), o.max_discount).otherwise(raw)
    df = df.select("*", reason.alias("reason"))
    applied = F.col("reason").isNull()
    return df.select(
        F.col("id").alias("order_id"), "offer_id", applied.alias("applied"), "reason",
        F.when(applied, F.coalesce(capped, dec(0))).otherwise(dec(0)).cast(FINE).alias("discount"),
        F.when(applied & (kind == "points_multiplier"), F.coalesce(o.points_multiplier, F.lit(1.0)))
        .otherwise(F.lit(1.0)).alias("multiplier"))


# Day parts and running promotions by local hour: lunch [11, 15), evening [17, 23).
MORNING_UNTIL, AFTERNOON_UNTIL = 12, 17
PROMOTIONS = (("lunch", 11, 15), ("evening", 17, 23))


def tag_dayparts(df: DataFrame, ts: str, tz: str, key: str = "id") -> DataFrame:
    """Day part of each row's local time and the promotion running then, with minutes left."""
    h, m = local_clock(ts, tz)
    daypart = F.when(h < MORNING_UNTIL, "morning").when(h < AFTERNOON_UNTIL, "afternoon").otherwise("evening")
    promo = F.lit(None).cast("string")
    left = F.lit(None).cast("int")
    for name, start, end in reversed(PROMOTIONS):
        running = (h >= start) & (h < end)
        promo = F.when(running, F.lit(name)).otherwise(promo)
        left = F.when(running, (F.lit(end) - h) * 60 - m).otherwise(left)
    return df.select(F.col(key).alias("order_id"), daypart.alias("daypart"), promo.alias("promotion"),
                     left.cast("int").alias("minutes_left"))
