"""Management reports: revenue, occupancy, KPIs, front-desk snapshot, task and
staff performance, vendor performance, funnels and latencies.

All are grouped aggregations (partial aggregation before the shuffle);
child tables are aggregated per key before they are joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import SUM, dec
from ..functions.time import days_between, hours_between, month_start, utc_date, utc_midnight
from .commerce import order_revenue, with_room_rates


def stayed() -> Column:
    """Whether a room order was neither cancelled nor a no-show; an unknown status is neither."""
    return ~F.coalesce(F.col("status").isin("cancelled", "no_show"), F.lit(False))


def daily_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    rooms = orders.where((F.col("channel") == "rooms") & ~F.col("status").eqNullSafe(F.lit("cancelled")))
    stays = with_room_rates(rooms.select("id", "placed_at", "room_id", "check_in", "check_out"), catalog)
    agg = stays.groupBy(utc_date("placed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum(F.col("rate") * F.col("nights")).cast(SUM).alias("revenue"))
    return agg.select("day", F.col("bookings").cast("long"), "revenue",
                      (F.col("revenue").cast("double") / F.col("bookings")).alias("avg_rate"))


def occupancy(orders: DataFrame, catalog: DataFrame, total_rooms: int = 250) -> DataFrame:
    """Nightly occupancy, ADR and RevPAR; a stay occupies [check-in date, check-out date)."""
    stays = orders.where((F.col("channel") == "rooms") & stayed() & F.col("check_in").isNotNull() & F.col("check_out").isNotNull())
    stays = with_room_rates(stays.select("id", "room_id", "check_in", "check_out"), catalog)
    first, last = utc_date("check_in"), F.date_sub(utc_date("check_out"), 1)
    nights = stays.where(utc_date("check_out") > utc_date("check_in")).select(
        F.explode(F.sequence(first, last)).alias("night"), "rate")
    agg = nights.groupBy("night").agg(F.count(F.lit(1)).alias("sold"), F.sum("rate").cast(SUM).alias("room_revenue"))
    occ = F.col("sold") / F.lit(float(total_rooms))
    adr = F.col("room_revenue").cast("double") / F.col("sold")
    return agg.select("night", F.col("sold").cast("long"), "room_revenue", occ.alias("occupancy"), adr.alias("adr"),
                      (occ * adr).alias("revpar"))


def occupancy_calendar(orders: DataFrame, catalog: DataFrame, total_rooms: int = 250) -> DataFrame:
    """Occupancy, ADR and RevPAR per night and per month, from the month of the first night sold to that of the last.

    Each stay counts as an arrival and a departure; running sums over the calendar give every night's guests, so
    the work doesn't grow with the length of stays.
    """
    stays = with_room_rates(orders.where((F.col("channel") == "rooms") & stayed() & (utc_date("check_in") < utc_date("check_out"))).select(
        "room_id", "check_in", "check_out"), catalog)
    arrival = F.struct(utc_date("check_in").alias("day"), F.lit(1).alias("guests"), F.col("rate"))
    departure = F.struct(utc_date("check_out").alias("day"), F.lit(-1).alias("guests"), (-F.col("rate")).alias("rate"))
    moves = stays.select(F.explode(F.array(arrival, departure)).alias("m")).groupBy("m.day").agg(
        F.sum("m.guests").alias("guests"), F.sum("m.rate").alias("rate"))
    span = moves.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence(F.trunc("first", "month"), F.last_day(F.date_sub("last", 1)))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    nights = days.join(moves, "day", "left").select(
        "day", F.coalesce(F.sum("guests").over(so_far), F.lit(0)).alias("sold"), F.coalesce(F.sum("rate").over(so_far), dec(0)).alias("revenue"))
    grains = F.explode(F.create_map(F.lit("day"), F.col("day"), F.lit("month"), F.trunc("day", "month").cast("date"))).alias("grain", "period")
    sold, revenue = F.sum("sold").cast("long"), F.sum("revenue").cast(SUM)
    totals = nights.select(grains, "sold", "revenue").groupBy("grain", "period").agg(
        sold.alias("sold"), (F.count("*") * total_rooms).alias("available"), revenue.alias("room_revenue"))
    money = F.col("room_revenue").cast("double")
    return totals.select("*", (F.col("sold") / F.col("available")).alias("occupancy"),
                         F.when(F.col("sold") > 0, money / F.col("sold")).alias("adr"), (money / F.col("available")).alias("revpar"))


def revenue_breakdown(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and share by (channel, source), per channel, and in total (a rollup)."""
    rev = order_revenue(orders.select("id", "channel", "source", "status", "room_id", "check_in", "check_out",
                                      "lines"), catalog)
    # a NULL source in the data is its own level-0 group; rollup levels come from grouping_id
    cube = rev.rollup("channel", "source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(SUM).alias("revenue"),
        F.grouping_id().alias("_gid"))
    total = F.max(F.when(F.col("_gid") == 3, F.col("revenue"))).over(Window.partitionBy())  # one row per channel and source
    j = cube.withColumn("_total", total)
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return j.select(level.cast("int").alias("level"), "channel", "source", F.col("orders").cast("long"),
                    F.coalesce("revenue", dec(0)).cast(SUM).alias("revenue"),
                    F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double"))
                    .alias("share"))


KPI_WINDOWS = (7, 30, 90, 365)


def kpi_changes(orders: DataFrame, catalog: DataFrame, complaints: DataFrame, as_of: dt.datetime,
                windows: Sequence[int] = KPI_WINDOWS) -> DataFrame:
    """Each KPI over the last ``days`` against the period before (conditional aggregation)."""
    longest = max(windows)
    start = as_of - dt.timedelta(days=2 * longest)
    rev = order_revenue(orders.where((F.col("placed_at") >= F.lit(start)) & (F.col("placed_at") < F.lit(as_of)))
                        .select("id", "channel", "status", "placed_at", "room_id", "check_in", "check_out", "lines"),
                        catalog)
    facts = (rev.select(F.col("placed_at").alias("t"), F.col("revenue").cast("double").alias("revenue"),
                        F.lit(1.0).alias("orders"), F.lit(0.0).alias("complaints"))
             .unionByName(complaints.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(as_of)))
                          .select(F.col("created_at").alias("t"), F.lit(0.0).alias("revenue"),
                                  F.lit(0.0).alias("orders"), F.lit(1.0).alias("complaints"))))
    aggs = []
    for d in windows:
        cur = (F.col("t") >= F.lit(as_of - dt.timedelta(days=d)))
        prev = (F.col("t") >= F.lit(as_of - dt.timedelta(days=2 * d))) & ~cur
        for k in ("revenue", "orders", "complaints"):
            aggs.append(F.coalesce(F.sum(F.when(cur, F.col(k))), F.lit(0.0)).alias(f"{k}|{d}|c"))
            aggs.append(F.coalesce(F.sum(F.when(prev, F.col(k))), F.lit(0.0)).alias(f"{k}|{d}|p"))
    wide = facts.agg(*aggs)
    rows = [F.struct(F.lit(k).alias("kpi"), F.lit(d).alias("days"), F.col(f"`{k}|{d}|c`").alias("current"),
                     F.col(f"`{k}|{d}|p`").alias("previous"))
            for k in ("revenue", "orders", "complaints") for d in windows]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    change = F.col("current") - F.col("previous")
    return long.select("kpi", F.col("days").cast("int"), "current", "previous", change.alias("change"),
                       F.when(F.col("previous") != 0, F.lit(100.0) * change / F.col("previous")).alias("pct_change"),
                       F.when(change > 0, "up").when(change < 0, "down").otherwise("flat").alias("direction"))


def operations_snapshot(orders: DataFrame, day: dt.date, total_rooms: int = 250) -> DataFrame:
    rooms = orders.where(F.col("channel") == "rooms")
    d = F.lit(day)
    cin, cout = utc_date("check_in"), utc_date("check_out")
    occupied = stayed() & (cin <= d) & (d < cout)
    check_ins = stayed() & (cin == d)
    agg = rooms.agg(
        F.count_if(occupied).alias("occupied"), F.count_if(check_ins).alias("check_ins"),
        F.count_if(stayed() & (cout == d)).alias("check_outs"),
        F.count_if(check_ins & (F.col("source") == "walk_in")).alias("walk_ins"),
        F.count_if((F.col("status") == "cancelled") & (cin == d)).alias("cancellations"))
    return agg.select(F.col("occupied").cast("long"), (F.lit(total_rooms) - F.col("occupied")).cast("long").alias(
        "available"), *[F.col(c).cast("long") for c in ("check_ins", "check_outs", "walk_ins", "cancellations")])


def task_completion_report(tasks: DataFrame) -> DataFrame:
    """Tasks, completions, rate and share by creation month and by category (grouping sets)."""
    df = tasks.select(month_start("created_at").alias("month"), "category",
                      (F.col("status") == "completed").alias("_done"))
    sets = df.groupingSets([["month"], ["category"]], "month", "category").agg(
        F.when(F.grouping("category") == 1, "month").otherwise("category").alias("grouping"),
        F.count("*").alias("tasks"), F.count_if("_done").alias("completed"))
    everything = F.sum(F.when(F.col("grouping") == "month", F.col("tasks"))).over(Window.partitionBy())  # one row a group
    return sets.select("grouping", "month", "category", "tasks", "completed", (F.col("completed") / F.col("tasks")).alias("rate"),
                       (F.col("tasks") / everything).alias("share"))


def overdue_report(tasks: DataFrame, as_of: dt.datetime) -> DataFrame:
    due = utc_midnight("due_date")
    late = tasks.where(~F.col("status").eqNullSafe(F.lit("completed")) & F.col("due_date").isNotNull()
                       & (due < F.lit(as_of)))
    days = days_between(F.lit(as_of), due)
    return late.groupBy("category", "priority").agg(
        F.count(F.lit(1)).cast("long").alias("overdue"), F.avg(days).alias("mean_days_late"),
        F.max(days).alias("max_days_late"))


def staff_performance(todos: DataFrame, profiles: DataFrame, month: dt.date) -> DataFrame:
    """Per internal worker: completions, rate, mean hours to complete and month-on-month trend."""
    this_start = month.replace(day=1)
    last_start = (this_start - dt.timedelta(days=1)).replace(day=1)
    next_start = (this_start + dt.timedelta(days=32)).replace(day=1)
    workers = profiles.where(F.col("service_category") == "internal").select(F.col("id").alias("profile_id"))
    done = F.col("status") == "completed"
    cmonth = utc_date("completed_at")
    agg = todos.groupBy(F.col("provider_id").alias("_p")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(done).alias("completed"),
        F.avg(F.when(done, hours_between("completed_at", "created_at"))).alias("mean_hours"),
        F.count_if(done & (cmonth >= F.lit(this_start)) & (cmonth < F.lit(next_start))).alias("this_month"),
        F.count_if(done & (cmonth >= F.lit(last_start)) & (cmonth < F.lit(this_start))).alias("last_month"))
    j = workers.join(agg, F.col("profile_id") == F.col("_p"), "inner")
    return j.select("profile_id", F.col("total").cast("long"), F.col("completed").cast("long"),
                    (F.col("completed") / F.col("total")).alias("rate"), "mean_hours",
                    F.col("this_month").cast("long"), F.col("last_month").cast("long"),
                    (F.col("this_month") - F.col("last_month")).cast("long").alias("trend"))


def vendor_performance(proposals: DataFrame, tasks: DataFrame, todos: DataFrame, profiles: DataFrame) -> DataFrame:
    vendors = profiles.where(F.col("service_category") == "external").select(F.col("id").alias("profile_id"))
    done = todos.groupBy(F.col("provider_id").alias("_p1")).agg(F.count_if(F.col("status") == "completed").alias(
        "completed"))
    accepted = F.col("status") == "accepted"
    quotes = proposals.groupBy(F.col("provider_id").alias("_p2")).agg(
        F.count(F.lit(1)).alias("proposals"), F.count_if(accepted).alias("_acc"),
        F.sum(F.when(accepted, F.col("quoted_price"))).alias("_value"))
    first_quote = proposals.groupBy("provider_id", "task_id").agg(F.min("created_at").alias("_first"))
    t = tasks.select(F.col("id").alias("_t"), F.col("created_at").alias("_tc"))
    speed = (first_quote.join(t, F.col("task_id") == F.col("_t"), "inner")
             .groupBy(F.col("provider_id").alias("_p3")).agg(F.avg(hours_between("_first", "_tc")).alias("quote_hours")))
    j = (vendors.join(done, F.col("profile_id") == F.col("_p1"), "left")
         .join(quotes, F.col("profile_id") == F.col("_p2"), "left")
         .join(speed, F.col("profile_id") == F.col("_p3"), "left")
         .where(F.col("_p1").isNotNull() | F.col("_p2").isNotNull()))
    return j.select("profile_id", F.coalesce("completed", F.lit(0)).cast("long").alias("completed"), "quote_hours",
                    F.coalesce("proposals", F.lit(0)).cast("long").alias("proposals"),
                    F.when(F.col("proposals") > 0, F.col("_acc") / F.col("proposals")).alias("acceptance"),
                    F.coalesce("_value", dec(0)).cast(SUM).alias("accepted_value"))


def complaint_funnel(complaints: DataFrame, tasks: DataFrame, responses: DataFrame, todos: DataFrame) -> DataFrame:
    responded = responses.select(F.col("task_id").alias("_rt")).distinct()
    finished = todos.where(F.col("status") == "completed").select(F.col("task_id").alias("_dt")).distinct()
    t = (tasks.where(F.col("complaint_id").isNotNull()).select("id", "complaint_id", "created_at")
         .join(responded, F.col("id") == F.col("_rt"), "left").join(finished, F.col("id") == F.col("_dt"), "left"))
    per_complaint = t.groupBy(F.col("complaint_id").alias("_c")).agg(
        F.min("created_at").alias("_first_task"), F.bool_or(F.col("_rt").isNotNull()).alias("_resp"),
        F.bool_or(F.col("_dt").isNotNull()).alias("_done"))
    j = complaints.select("id", "complaint_type", "created_at").join(per_complaint, F.col("id") == F.col("_c"), "left")
    has_task = F.col("_c").isNotNull()
    return j.groupBy("complaint_type").agg(
        F.count(F.lit(1)).cast("long").alias("complaints"), F.count_if(has_task).cast("long").alias("with_task"),
        F.count_if(F.coalesce("_resp", F.lit(False))).cast("long").alias("with_response"),
        F.count_if(F.coalesce("_done", F.lit(False))).cast("long").alias("with_done"),
        F.avg(F.when(has_task, hours_between("_first_task", "created_at"))).alias("hours_to_task"))


def first_response_hours(responses: DataFrame, tasks: DataFrame, by: Sequence[str] = ("task_id", "provider_id")
                         ) -> DataFrame:
    """Hours from task creation to the earliest response, per ``by`` group of responses."""
    first = responses.groupBy(*by).agg(F.min("created_at").alias("_first"))
    t = tasks.select(F.col("id").alias("_t"), F.col("created_at").alias("_tc"), F.col("category").alias("category"))
    return first.join(t, F.col("task_id") == F.col("_t"), "inner").withColumn(
        "hours", hours_between("_first", "_tc"))


def provider_latency(responses: DataFrame, tasks: DataFrame) -> DataFrame:
    pairs = first_response_hours(responses, tasks)
    return pairs.groupBy("provider_id").agg(F.count(F.lit(1)).cast("long").alias("tasks"),
                                            F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))


def manager_workload(profiles: DataFrame, notifications: DataFrame, tasks: DataFrame, proposals: DataFrame,
                     actions: DataFrame) -> DataFrame:
    managers = profiles.where(F.col("role") == "manager").select(F.col("user_id").alias("manager_id"))
    n = notifications.groupBy(F.col("user_id").alias("_k1")).agg(
        F.count(F.lit(1)).alias("notifications"), F.count_if(~F.coalesce("is_read", F.lit(False))).alias("unread"))
    t = tasks.groupBy(F.col("created_by").alias("_k2")).agg(F.count(F.lit(1)).alias("tasks_created"))
    q = proposals.where(F.col("status") == "pending").groupBy(F.col("manager_id").alias("_k3")).agg(
        F.count(F.lit(1)).alias("pending_quotes"))
    a = actions.where(F.col("kind") == "complaint_ack").groupBy(F.col("actor_id").alias("_k4")).agg(
        F.count_distinct("target_id").alias("acknowledgements"))
    j = managers
    for df, k in ((n, "_k1"), (t, "_k2"), (q, "_k3"), (a, "_k4")):
        j = j.join(df, F.col("manager_id") == F.col(k), "left")
    return j.select("manager_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                    ("notifications", "unread", "tasks_created", "pending_quotes",
                                     "acknowledgements")])


def trending_tags(posts: DataFrame, k: int = 5) -> DataFrame:
    """Tags carried by the most posts (ties by tag), with their rank."""
    counts = posts.select(F.explode(F.array_distinct("tags")).alias("tag")).where(
        F.col("tag").isNotNull()).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("tag").asc()]
    return counts.orderBy(*order).limit(k).select("tag", "posts", F.row_number().over(Window.orderBy(*order)).alias("rank"))


def vendor_accounts(invoices: DataFrame, quotes: DataFrame, as_of: dt.datetime, quote_valid_days: int = 30) -> DataFrame:
    """Per vendor: invoice amounts by state, distinct tasks billed, and pending quotes still valid at ``as_of``."""
    def amount(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("amount"))), dec(0)).cast(SUM).alias(status)

    states = ("paid", "pending", "overdue")
    billed = invoices.groupBy("vendor_id").agg(*[amount(s) for s in states])
    tasks = invoices.select("vendor_id", F.explode("tasks").alias("task_id")).distinct().groupBy("vendor_id").agg(
        F.count("task_id").alias("tasks_billed"))
    valid_from = as_of - dt.timedelta(days=quote_valid_days)
    valid = quotes.where((F.col("status") == "pending") & F.col("created_at").between(F.lit(valid_from), F.lit(as_of))).groupBy(
        F.col("provider_id").alias("vendor_id")).agg(F.count("*").alias("valid_quotes"))
    return billed.join(tasks, "vendor_id", "left").join(valid, "vendor_id", "full").select(
        "vendor_id", *[F.coalesce(s, dec(0)).cast(SUM).alias(f"{s}_amount") for s in states],
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tasks_billed", "valid_quotes")])


def room_availability(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rooms booked and left per room type, for every night from the first to the last one that anybody booked."""
    rooms = catalog.where("channel = 'rooms'").select(F.col("id").alias("room_id"), "max_availability")
    stays = orders.where((F.col("channel") == "rooms") & ~F.coalesce(F.col("status").isin("cancelled", "no_show"), F.lit(False))).select(
        "room_id", utc_date("check_in").alias("arrival"), utc_date("check_out").alias("departure")).where("arrival < departure")
    # stays of the same type and dates are counted before they are spread over their nights
    stays = stays.groupBy("room_id", "arrival", "departure").agg(F.count("*").alias("rooms")).join(rooms.select("room_id"), "room_id")
    booked = stays.select("room_id", "rooms", F.explode(F.sequence("arrival", F.date_sub("departure", 1))).alias("night")).groupBy(
        "room_id", "night").agg(F.sum("rooms").alias("booked"))
    span = stays.agg(F.min("arrival").alias("first"), F.date_sub(F.max("departure"), 1).alias("last")).where("first is not null")
    calendar = rooms.crossJoin(F.broadcast(span)).select("room_id", "max_availability", F.explode(F.sequence("first", "last")).alias("night"))
    booked_or_none = F.coalesce("booked", F.lit(0).cast("long"))
    return calendar.join(booked, ["room_id", "night"], "left").select(
        "room_id", "night", booked_or_none.alias("booked"), (F.col("max_availability") - booked_or_none).cast("long").alias("free"))


def provider_workload(profiles: DataFrame, todos: DataFrame, proposals: DataFrame, responses: DataFrame,
                      as_of: dt.datetime, recent_days: int = 30) -> DataFrame:
    """Per service profile: open and overdue todos, open quotes and responses in the last
    ``recent_days`` - a dispatcher's view for spreading new tasks."""
    providers = profiles.where(F.col("service_category").isin("internal", "external")).select(
        F.col("id").alias("profile_id"), F.col("service_category").alias("category"))
    open_todo = ~F.col("status").eqNullSafe(F.lit("completed"))
    overdue = open_todo & F.col("due_date").isNotNull() & (utc_midnight("due_date") < F.lit(as_of))
    t = todos.groupBy(F.col("provider_id").alias("_p1")).agg(F.count_if(open_todo).alias("open_todos"),
                                                            F.count_if(overdue).alias("overdue_todos"))
    q = proposals.where(F.col("status").isin("pending", "counter_proposed")).groupBy(
        F.col("provider_id").alias("_p2")).agg(F.count(F.lit(1)).alias("open_quotes"))
    since = as_of - dt.timedelta(days=recent_days)
    r = responses.where((F.col("created_at") >= F.lit(since)) & (F.col("created_at") < F.lit(as_of))).groupBy(
        F.col("provider_id").alias("_p3")).agg(F.count(F.lit(1)).alias("recent_responses"))
    j = (providers.join(t, F.col("profile_id") == F.col("_p1"), "left")
         .join(q, F.col("profile_id") == F.col("_p2"), "left")
         .join(r, F.col("profile_id") == F.col("_p3"), "left"))
    return j.select("profile_id", "category", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                                ("open_todos", "overdue_todos", "open_quotes", "recent_responses")])


# Age buckets of the complaint backlog: (label, lower bound in hours), ascending.
BACKLOG_BUCKETS = (("under_1d", 0), ("1_3d", 24), ("3_7d", 72), ("over_7d", 168))


def complaint_backlog(complaints: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unresolved complaints (open or acknowledged, created before ``as_of``) by type and age bucket."""
    live = complaints.where(F.col("status").isin("open", "acknowledged") & (F.col("created_at") < F.lit(as_of)))
    age = hours_between(F.lit(as_of), "created_at")
    bucket = F.lit(BACKLOG_BUCKETS[0][0])
    for label, low in BACKLOG_BUCKETS[1:]:
        bucket = F.when(age >= low, F.lit(label)).otherwise(bucket)
    return live.groupBy("complaint_type", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("complaints"), F.max(age).alias("oldest_hours"))
