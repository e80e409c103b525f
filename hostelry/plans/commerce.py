"""Jobs over guest orders and the catalog: pricing, receipts, validation, offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import billing
from ..operators import commerce as ops
from ..sources.sinks import RunOutput
from ..sources.tables import Tables


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    """Item count and subtotal of every non-room order's cart lines."""
    t = Tables(spark, root)
    return ops.cart_totals(t.guest_orders, t.catalog)


def stay_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Nights, room subtotal, savings, 15% tax and preview points of every room booking."""
    t = Tables(spark, root)
    return ops.stay_quotes(t.guest_orders, t.catalog)


def booking_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every room booking with tax, add-ons and capped points redemption."""
    t = Tables(spark, root)
    return ops.price_bookings(t.guest_orders, t.catalog)


def dining_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every dining order with tax, room-service fee, tip and points."""
    t = Tables(spark, root)
    return ops.price_dining(t.guest_orders, t.catalog)


def event_order_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every event-ticket order."""
    t = Tables(spark, root)
    return ops.price_event_orders(t.guest_orders, t.catalog)


def shop_order_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Totals and delivery dates of every shop order."""
    t = Tables(spark, root)
    return ops.price_shop_orders(t.guest_orders, t.catalog)


def travel_order_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Totals of every travel order with optional insurance and photo package."""
    t = Tables(spark, root)
    return ops.price_travel_orders(t.guest_orders, t.catalog)


def order_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One receipt row per order with its confirmation code."""
    return ops.order_receipts(Tables(spark, root).guest_orders)


def checkout_validation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Missing checkout fields per order; orders are written split into accepted
    (``valid=true``) and quarantined (``valid=false``) folders."""
    orders = Tables(spark, root).guest_orders
    checked = orders.select("*", ops.checkout_errors(orders).alias("errors"))
    checked = checked.withColumn("valid", F.size("errors") == 0)
    run = RunOutput(spark, "checkout_validation", output)
    written = run.write(checked, "orders", partition_by=["valid"])
    return written.select(F.col("id").alias("order_id"), F.col("valid").cast("boolean").alias("valid"), "errors")


def checkout_pricing(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Price, validate and receipt every checkout of every channel in one receipt table.

    Totals come from the channel formulas (room bookings, dining, events,
    shop, travel); each receipt row also carries the validation outcome.
    The table is written partitioned by channel and returned read back.
    """
    t = Tables(spark, root)
    orders, catalog = t.guest_orders, t.catalog
    totals = ops.checkout_totals(orders, catalog)
    receipts = ops.order_receipts(orders).join(ops.validate_checkouts(orders), "order_id", "left")
    table = receipts.join(totals, "order_id", "left").select(
        "order_id", "channel", "receipt_code", "card_last4", F.col("total").cast("decimal(18,4)").alias("total"),
        "valid", "errors")
    run = RunOutput(spark, "checkout_pricing", output)
    return run.write(table, "receipts", partition_by=["channel"]).select(
        "order_id", "channel", "receipt_code", "card_last4", "total", "valid", "errors")


def offer_application(spark: SparkSession, root: str) -> DataFrame:
    """Promo-code matching, checks and capped discount or points multiplier per order."""
    t = Tables(spark, root)
    return ops.apply_offers(t.guest_orders, t.catalog)


def daypart_tags(spark: SparkSession, root: str, tz: str = "America/Los_Angeles") -> DataFrame:
    """Local day part and running promotion of every order's placement time."""
    return ops.tag_dayparts(Tables(spark, root).guest_orders, "placed_at", tz)


def stay_folios(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Bill of every stay with what was charged to the room; charges that fit no stay are written for follow-up."""
    t = Tables(spark, root)
    run = RunOutput(spark, "stay_folios", output)
    charges = run.write(billing.room_charges(t.guest_orders, t.catalog), "charges")
    run.write(charges.where("stay_id is null").drop("stay_id"), "charges_without_stay")
    return billing.stay_folios(t.guest_orders, t.catalog, charges)
