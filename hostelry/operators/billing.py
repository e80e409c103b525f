"""Bills: what guests owe for a stay, and what vendors charge for tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import SUM, dec
from ..functions.rank import latest_by
from ..functions.time import utc_date
from .commerce import CHANNEL_PARTS, checkout_totals
from .reports import stayed

BILL = "decimal(18,4)"


def room_charges(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders charged to a room, with their total and the stay (``stay_id``) whose bill they are on, if any.

    A charge goes to the guest's stay that was running when it was placed; of several, the one that began last. Stays
    meet charges by guest and day, so a guest with very many of both is spread over the days.
    """
    charges = orders.where(F.col("channel").isin(*CHANNEL_PARTS) & (F.col("payment_method") == "room_charge")
                           & ~F.col("status").eqNullSafe(F.lit("cancelled")))
    stays = orders.where((F.col("channel") == "rooms") & stayed() & (F.col("check_in") <= F.col("check_out"))).select(
        F.col("id").alias("stay_id"), "guest_id", "check_in", "check_out",
        F.explode(F.sequence(utc_date("check_in"), utc_date("check_out"))).alias("day"))
    running = charges.select("id", "guest_id", "placed_at", utc_date("placed_at").alias("day")).join(stays, ["guest_id", "day"]).where(
        F.col("placed_at").between(F.col("check_in"), F.col("check_out")))
    chosen = latest_by(running, ["id"], [F.col("check_in").desc(), F.col("stay_id")]).select("id", "stay_id")
    totals = checkout_totals(charges, catalog).withColumnRenamed("order_id", "id")
    return charges.select("id", "guest_id", "channel", "placed_at", "room_number").join(totals, "id").join(chosen, "id", "left")


def stay_folios(orders: DataFrame, catalog: DataFrame, charges: DataFrame) -> DataFrame:
    """One bill per stay: the booking's total and the sum of its charges."""
    stays = orders.where((F.col("channel") == "rooms") & stayed())
    booked = checkout_totals(stays, catalog).select(F.col("order_id").alias("stay_id"), F.col("total").cast(SUM).alias("room_total"))
    added = charges.where("stay_id is not null").groupBy("stay_id").agg(F.count("*").alias("charges"), F.sum("total").alias("_added"))
    total = F.coalesce("_added", dec(0)).cast(BILL)
    return stays.select(F.col("id").alias("stay_id"), "guest_id").join(booked, "stay_id").join(added, "stay_id", "left").select(
        "stay_id", "guest_id", "room_total", F.coalesce("charges", F.lit(0)).cast("long").alias("charges"), total.alias("charges_total"),
        (F.col("room_total") + total).cast(BILL).alias("total"))


def check_invoices(invoices: DataFrame, proposals: DataFrame) -> DataFrame:
    """Per invoice, how many of its tasks an earlier invoice lists too, how many have no agreed quote, and what it
    charges beyond the agreed prices."""
    listed = invoices.select("invoice_id", "vendor_id", F.struct(F.col("issued_date").isNull(), "issued_date", "invoice_id").alias("_order"),
                             F.explode(F.array_compact(F.array_distinct("tasks"))).alias("task_id"))
    first = listed.groupBy("vendor_id", "task_id").agg(F.min("_order").alias("_first"))
    agreed = proposals.where("status = 'accepted'").groupBy(F.col("provider_id").alias("vendor_id"), "task_id").agg(
        F.max_by(F.struct("quoted_price"), F.struct("created_at", "id")).alias("_quote"))
    per_task = listed.join(first, ["vendor_id", "task_id"], "left").join(agreed, ["vendor_id", "task_id"], "left")
    sums = per_task.groupBy("invoice_id").agg(
        F.count("*").alias("tasks"), F.count_if(F.col("_first") < F.col("_order")).alias("rebilled"),
        F.count_if(F.col("_quote").isNull()).alias("unquoted"), F.sum("_quote.quoted_price").alias("agreed"))
    agreed_sum = F.coalesce("agreed", dec(0)).cast(SUM)
    return invoices.drop("tasks").join(sums, "invoice_id", "left").select(
        "invoice_id", "vendor_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tasks", "rebilled", "unquoted")],
        agreed_sum.alias("agreed"), (F.col("amount") - agreed_sum).cast(SUM).alias("excess"))
