"""Guest-side jobs: member cards, birthdays, feedback, reviews, toggles, carts,
loyalty points and referrals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.graph import connected_components
from ..functions.money import SUM, dec
from ..functions.rank import latest_by, positions, running_sum
from ..functions.text import blank_if_null, strip_ws
from ..functions.time import MICROS_PER_DAY, utc_date, utc_midnight
from ..session import checkpointed
from ..sources.feeds import actions_of, as_bool, as_int, as_long
from .commerce import order_revenue


def member_profiles(profiles: DataFrame) -> DataFrame:
    """One card per account from its earliest profile; missing text becomes ''."""
    first = latest_by(profiles, ["user_id"], [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    return first.select("user_id", *[blank_if_null(c).alias(c) for c in
                                     ("first_name", "last_name", "email", "phone", "location")],
                        utc_date("created_at").alias("member_since"))


def upcoming_birthdays(profiles: DataFrame, as_of: dt.datetime, within: int = 30) -> DataFrame:
    """Days until each next birthday midnight (UTC); 29 February falls on 1 March in common years."""
    b = F.col("birthday")

    def in_year(year: int) -> Column:
        return F.date_add(F.make_date(F.lit(year), F.month(b), F.lit(1)), F.dayofmonth(b) - 1)

    this_year = in_year(as_of.year)
    nxt = F.when(utc_midnight(this_year) > F.lit(as_of), this_year).otherwise(in_year(as_of.year + 1))
    micros = F.unix_micros(utc_midnight(nxt)) - F.lit(int(as_of.timestamp() * 1_000_000))
    days = F.ceil(micros / F.lit(float(MICROS_PER_DAY))).cast("int")
    return profiles.where(b.isNotNull()).select(F.col("id").alias("profile_id"), days.alias("days_until")).select(
        "profile_id", "days_until", (F.col("days_until") <= within).alias("upcoming"))


# Rating labels for ratings 1 to 5.
RATING_LABELS = ("Very Poor", "Poor", "Fair", "Good", "Excellent")


def classify_feedback(actions: DataFrame) -> DataFrame:
    fb = actions_of(actions, "feedback")
    rating = as_int("p.rating")
    accepted = F.coalesce((rating != 0), F.lit(False))
    kind = F.when(rating >= 4, "positive").when(rating <= 2, "negative").otherwise("suggestion")
    label = F.element_at(F.array(*[F.lit(x) for x in RATING_LABELS]), rating)
    label = F.when((rating >= 1) & (rating <= 5), label)
    anon = F.coalesce(as_bool("p.is_anonymous"), F.lit(False))
    return fb.select(
        "action_id", F.col("p.section").alias("section"), rating.alias("rating"), accepted.alias("accepted"),
        F.when(accepted, kind).alias("feedback_type"), F.when(accepted, label).alias("label"),
        F.when(anon, F.lit("")).otherwise(F.col("p.name")).alias("name"),
        F.when(anon, F.lit("")).otherwise(F.col("p.email")).alias("email"))


def reviews(actions: DataFrame) -> DataFrame:
    """One review per target id (lowest seq) with its rating."""
    r = actions_of(actions, "review").where(F.col("target_id").isNotNull())
    first = latest_by(r, ["target_id"], [F.col("seq").asc()])
    return first.select(F.col("target_id").alias("review_id"), as_int("p.rating").alias("rating"),
                        as_long("p.photos").alias("photos"), "actor_id", "ts", "action_id")


def rank_reviews(actions: DataFrame, sort_by: str = "helpful", rating: int | None = None,
                 limit: int | None = None) -> DataFrame:
    """Reviews ordered by helpfulness (or recency / rating), ties by ascending id."""
    rv = reviews(actions)
    if rating is not None:
        rv = rv.where(F.col("rating") == rating)
    votes = (actions.where(F.col("kind") == "review_helpful").select("action_id", "target_id").distinct()
             .groupBy(F.col("target_id").alias("_t")).agg(F.count(F.lit(1)).alias("_votes")))
    df = rv.join(votes, F.col("review_id") == F.col("_t"), "left").select(
        "review_id", "rating", "ts", F.coalesce(F.col("_votes"), F.lit(0)).cast("long").alias("helpful"))
    orders = {"helpful": [F.col("helpful").desc()], "recent": [F.col("ts").desc_nulls_last()],
              "rating-high": [F.col("rating").desc_nulls_last()], "rating-low": [F.col("rating").asc_nulls_last()]}
    ranked = positions(df, [], [*orders[sort_by], F.col("review_id").asc()])
    if limit is not None:
        ranked = ranked.where(F.col("position") <= limit)
    return ranked.select("review_id", "rating", "helpful", "position")


def review_summary(actions: DataFrame) -> DataFrame:
    rv = reviews(actions).where(F.col("rating").between(1, 5))
    n = F.count(F.lit(1))
    share = [(F.lit(100.0) * F.count_if(F.col("rating") == s) / n).alias(f"pct_{s}") for s in range(1, 6)]
    agg = rv.agg(n.alias("reviews"), F.avg("rating").alias("mean"), *share,
                 (F.lit(100.0) * F.count_if(F.col("rating") >= 4) / n).alias("recommend_pct"))
    nulls_if_empty = [F.when(F.col("reviews") > 0, F.col(c)).alias(c) for c in
                      ["mean", *[f"pct_{s}" for s in range(1, 6)], "recommend_pct"]]
    return agg.select(F.col("reviews").cast("long"), *nulls_if_empty)


def satisfaction_scores(actions: DataFrame, target: float = 4.5) -> DataFrame:
    fb = actions_of(actions, "feedback").select(F.col("p.section").alias("section"),
                                                as_int("p.rating").alias("rating"))
    agg = fb.where(F.col("rating").between(1, 5)).groupBy("section").agg(
        F.count(F.lit(1)).alias("responses"), F.avg("rating").alias("mean"))
    return agg.select("section", F.col("responses").cast("long"), "mean",
                      (F.col("mean") - F.lit(target)).alias("gap"), (F.lit(100.0) * F.col("mean") / 5).alias(
                          "score_pct"))


def membership_toggles(actions: DataFrame) -> DataFrame:
    """Current list memberships: an item is present after an odd number of toggles."""
    t = actions_of(actions, "toggle")
    counts = t.groupBy(F.col("actor_id").alias("owner_id"), F.col("p.list").alias("list"),
                       F.col("target_id").alias("item_id")).agg(F.count(F.lit(1)).alias("toggles"))
    return counts.where(F.col("toggles") % 2 == 1).select("owner_id", "list", "item_id",
                                                           F.col("toggles").cast("long"))


CART_KINDS = ("cart_add", "cart_remove", "cart_set", "cart_delete", "cart_clear")


def cart_state(actions: DataFrame) -> DataFrame:
    """Final item quantities of every cart from its add / remove / set / delete / clear log.

    Events before the cart's last clear and before the item's last set or delete
    are irrelevant.  After that reset value v0, adds and removes form a walk
    floored at 0, whose final value is ``S_n - least(0, min S_i)`` for the
    unfloored running sums ``S_i`` starting at ``S_0 = v0``.
    """
    # an event without a cart id belongs to no cart
    ev = actions_of(actions, list(CART_KINDS)).where(F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("cart_id"), "kind", F.col("p.item_id").alias("item_id"),
        as_long("p.quantity").alias("quantity"), F.struct("ts", "seq").alias("_at"))
    clears = ev.where(F.col("kind") == "cart_clear").groupBy("cart_id").agg(F.max("_at").alias("_cleared"))
    items = (ev.where(F.col("kind") != "cart_clear").join(clears, "cart_id", "left")
             .where(F.col("_cleared").isNull() | (F.col("_at") > F.col("_cleared"))).drop("_cleared"))
    resets = (items.where(F.col("kind").isin("cart_set", "cart_delete"))
              .groupBy("cart_id", "item_id")
              .agg(F.max_by(F.struct("kind", "quantity"), F.col("_at")).alias("_r"), F.max("_at").alias("_reset_at")))
    tail = (items.where(F.col("kind").isin("cart_add", "cart_remove")).join(resets, ["cart_id", "item_id"], "left")
            .where(F.col("_reset_at").isNull() | (F.col("_at") > F.col("_reset_at"))))
    v0 = (resets.select("cart_id", "item_id", F.when(F.col("_r.kind") == "cart_set",
                                                      F.greatest(F.coalesce(F.col("_r.quantity"), F.lit(0)),
                                                                 F.lit(0))).otherwise(F.lit(0)).alias("_v0")))
    steps = tail.select("cart_id", "item_id", "_at",
                        F.when(F.col("kind") == "cart_add", 1).otherwise(-1).cast("long").alias("_d"))
    walk = running_sum(steps, ["cart_id", "item_id"], [F.col("_at")], "_d", "_s")
    walk = walk.groupBy("cart_id", "item_id").agg(F.max_by("_s", "_at").alias("_sn"), F.min("_s").alias("_smin"))
    both = v0.join(walk, ["cart_id", "item_id"], "full")
    start = F.coalesce(F.col("_v0"), F.lit(0)).cast("long")
    s_n = start + F.coalesce(F.col("_sn"), F.lit(0))
    s_min = F.least(start, start + F.coalesce(F.col("_smin"), F.lit(0)))
    final = s_n - F.least(F.lit(0).cast("long"), s_min)
    return both.select("cart_id", "item_id", final.cast("long").alias("quantity")).where(F.col("quantity") > 0)


def abandoned_carts(actions: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Carts that still hold items and were not checked out at or after their last event, with owner and value.

    Unknown items and items without a price are worth nothing.
    """
    events = actions.where(F.col("kind").isin(*CART_KINDS) & F.col("target_id").isNotNull())
    last = events.groupBy(F.col("target_id").alias("cart_id")).agg(F.max(F.struct("ts", "seq", "actor_id")).alias("_last"))
    prices = catalog.select(F.col("id").alias("item_id"), "price")
    left = cart_state(actions).join(prices, "item_id", "left").groupBy("cart_id").agg(
        F.sum("quantity").alias("items"), F.coalesce(F.sum(F.col("price") * F.col("quantity")), dec(0)).cast(SUM).alias("value"))
    placed = orders.where("cart_id is not null").groupBy("cart_id").agg(F.max("placed_at").alias("_placed"))
    return left.join(last, "cart_id").join(placed, "cart_id", "left").where(
        F.col("_placed").isNull() | (F.col("_placed") < F.col("_last.ts"))).select(
        "cart_id", "_last.actor_id", F.col("_last.ts").alias("last_event"), "items", "value")


def guest_identities(profiles: DataFrame, complaints: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts and email addresses that belong to one person, over any chain of rows that name both.

    An identity is named by its lowest account, or its lowest address if it has none. Text without exactly one ``@``
    between other text is no address.
    """
    rows = profiles.select("user_id", "email").union(complaints.select("user_id", "email")).union(
        orders.select("guest_id", "contact.email"))
    email = F.lower(strip_ws("email"))
    # the first letter tells accounts from addresses and sorts accounts first
    pairs = checkpointed(rows.select(F.concat(F.lit("a"), "user_id").alias("a"),
                                     F.when(email.rlike("^[^@]+@[^@]+$"), F.concat(F.lit("e"), email)).alias("b")).distinct())
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    named = connected_components(pairs, checkpointed)
    return nodes.join(named, "node", "left").select(
        F.when(F.col("node").startswith("a"), "account").otherwise("email").alias("kind"), F.substring("node", 2, 1 << 30).alias("node"),
        F.substring(F.coalesce("component", "node"), 2, 1 << 30).alias("identity_id"))


# Points earned per unit of revenue by channel, and the redemption cap by channel.
EARN_RATES = {"rooms": 10, "dining": 5, "events": 6}
REDEEM_CAPS = {"rooms": "0.15", "events": "0.15", "dining": "0.20"}
PHOTO_REVIEW_POINTS = 200
WELCOME_POINTS = 1000
REFERRAL_POINTS = 1000


def _lookup(c: Column, mapping: dict, cast: str) -> Column:
    out = F.lit(None).cast(cast)
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), (dec(v) if isinstance(v, str) else F.lit(v)).cast(cast)).otherwise(out)
    return out


def converted_guests(orders: DataFrame) -> DataFrame:
    return (orders.where(~F.col("status").eqNullSafe(F.lit("cancelled")) & F.col("guest_id").isNotNull())
            .select(F.col("guest_id").alias("_guest")).distinct())


def loyalty_entries(orders: DataFrame, catalog: DataFrame, actions: DataFrame) -> DataFrame:
    """Ledger entries (member_id, source_id, kind, points, ts)."""
    live = orders.where(F.col("guest_id").isNotNull() & F.col("channel").isin(*EARN_RATES))
    rev = order_revenue(live.select("id", "guest_id", "channel", "status", "placed_at", "room_id", "check_in",
                                    "check_out", "lines", "points", "use_points"), catalog)
    cap = _lookup(F.col("channel"), REDEEM_CAPS, "decimal(4,2)")
    offered = F.coalesce(F.col("points"), F.lit(0)).cast("decimal(20,0)") / dec(100)
    earned = F.floor(F.col("revenue") * _lookup(F.col("channel"), EARN_RATES, "int")).cast("long")
    redeemed = F.when(F.col("use_points"), F.floor(dec(100) * F.least(offered, cap * F.col("revenue"))).cast("long"))
    # each order is priced once for both of its entries
    both = F.explode(F.array(F.struct(F.lit("earn").alias("kind"), earned.alias("points")), F.struct(F.lit("redeem").alias("kind"), (-redeemed).alias("points"))))
    booked = rev.select(F.col("guest_id").alias("member_id"), F.col("id").alias("source_id"), both.alias("e"), F.col("placed_at").alias("ts")).select(
        "member_id", "source_id", "e.*", "ts").where("kind = 'earn' or points <> 0")
    photo = actions_of(actions, "review").where(as_long("p.photos") >= 1).select(
        F.col("actor_id").alias("member_id"), F.col("action_id").alias("source_id"),
        F.lit("photo_review").alias("kind"), F.lit(PHOTO_REVIEW_POINTS).cast("long").alias("points"), "ts")
    signups = actions_of(actions, "signup").where(F.col("actor_id").isNotNull())
    welcome = latest_by(signups, ["actor_id"], [F.col("ts").asc(), F.col("seq").asc()]).select(
        F.col("actor_id").alias("member_id"), F.col("action_id").alias("source_id"),
        F.lit("welcome").alias("kind"), F.lit(WELCOME_POINTS).cast("long").alias("points"), "ts")
    referrals = actions_of(actions, "referral").join(
        converted_guests(orders), F.col("p.friend_user_id") == F.col("_guest"), "left_semi").select(
        F.col("actor_id").alias("member_id"), F.col("action_id").alias("source_id"),
        F.lit("referral").alias("kind"), F.lit(REFERRAL_POINTS).cast("long").alias("points"), "ts")
    parts = [booked, photo, welcome, referrals]
    return reduce(DataFrame.unionByName, parts).where(F.col("member_id").isNotNull())


def loyalty_ledger(entries: DataFrame) -> DataFrame:
    """Entries with each member's running balance by (ts, kind, source_id)."""
    return running_sum(entries, ["member_id"], [F.col("ts"), F.col("kind"), F.col("source_id")], "points",
                       "balance").select("member_id", "source_id", "kind", "points", "ts",
                                         F.col("balance").cast("long"))


TIERS = "name string, threshold bigint"
# Loyalty tiers: (name, points from which a member has it)
DEFAULT_TIERS = (("Member", 0), ("Gold Special", 10_000), ("Platinum Special", 15_000))


def _with_tiers(df: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every row with the whole ladder ``_tiers``, lowest first: a loyalty scheme has a handful of tiers."""
    ladder = tiers.agg(F.sort_array(F.collect_list(F.struct("threshold", "name"))).alias("_tiers"))
    return df.crossJoin(F.broadcast(ladder))


def _tier(balance: Column) -> Column:
    """The highest tier that a balance reaches, or the lowest one if it reaches none."""
    reached = F.filter("_tiers", lambda t: t["threshold"] <= balance)
    return F.when(F.size(reached) > 0, F.element_at(reached, -1)).otherwise(F.get("_tiers", F.lit(0)))


def loyalty_status(entries: DataFrame, tiers: DataFrame) -> DataFrame:
    """Balance, lifetime earnings, tier of ``tiers`` (name, threshold) and what is missing to the next one."""
    agg = _with_tiers(entries.groupBy("member_id").agg(
        F.sum("points").cast("long").alias("balance"),
        F.coalesce(F.sum(F.when(F.col("points") > 0, F.col("points"))), F.lit(0)).cast("long").alias("lifetime")), tiers)
    above = F.filter("_tiers", lambda t: t["threshold"] > _tier(F.col("balance"))["threshold"])
    df = agg.select("member_id", "balance", "lifetime", (F.col("balance").cast("decimal(20,0)") / dec(100)).cast("decimal(18,2)").alias(
        "cash_value"), _tier(F.col("balance"))["name"].alias("tier"), F.get(above, F.lit(0))["threshold"].alias("next_threshold"))
    return df.select("*", (F.col("next_threshold") - F.col("balance")).alias("points_to_next"),
                     (F.col("balance") / F.col("next_threshold")).alias("progress"))


def tier_changes(ledger: DataFrame, tiers: DataFrame) -> DataFrame:
    """Ledger entries that took a member to another tier; before the first entry the balance is 0.

    The balance before an entry follows from the entry itself, so members' histories need no ordering here.
    """
    before, after = _tier(F.col("balance") - F.col("points"))["name"], _tier(F.col("balance"))["name"]
    return _with_tiers(ledger, tiers).select("member_id", "source_id", "kind", "ts", "balance", before.alias("from_tier"),
                                             after.alias("to_tier")).where("from_tier <> to_tier")


def referral_rewards(actions: DataFrame, orders: DataFrame) -> DataFrame:
    refs = actions_of(actions, "referral").where(F.col("actor_id").isNotNull()).select(
        F.col("actor_id").alias("member_id"), F.col("p.friend_email").alias("friend_email"),
        F.col("p.friend_user_id").alias("friend_user_id"))
    refs = refs.join(converted_guests(orders), F.col("friend_user_id") == F.col("_guest"), "left")
    agg = refs.groupBy("member_id").agg(F.count_distinct("friend_email").alias("referred"),
                                        F.count_distinct("_guest").alias("converted"))
    return agg.select("member_id", F.col("referred").cast("long"), F.col("converted").cast("long"),
                      (F.col("converted") * REFERRAL_POINTS).cast("long").alias("reward_points"))


def guest_activity(profiles: DataFrame, orders: DataFrame, catalog: DataFrame, complaints: DataFrame,
                   actions: DataFrame) -> DataFrame:
    guests = profiles.where(F.col("role") == "guest").select(F.col("user_id").alias("guest_id"))
    cols = ["id", "guest_id", "channel", "status", "placed_at", "room_id", "check_in", "check_out", "lines"]
    mine = orders.where(F.col("guest_id").isNotNull()).select(*cols)
    spend = order_revenue(mine, catalog).groupBy(F.col("guest_id").alias("_g1")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(18,2)").alias("spend"))
    last_order = mine.groupBy(F.col("guest_id").alias("_g2")).agg(F.max("placed_at").alias("_lo"))
    comp = complaints.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_g3")).agg(
        F.count(F.lit(1)).alias("complaints"), F.max("created_at").alias("_lc"))
    acts = actions.where(F.col("actor_id").isNotNull()).groupBy(F.col("actor_id").alias("_g4")).agg(
        F.count_distinct(F.when(F.col("kind") == "review", F.col("target_id"))).alias("reviews"),
        F.max("ts").alias("_la"))
    df = (guests.join(spend, F.col("guest_id") == F.col("_g1"), "left")
          .join(last_order, F.col("guest_id") == F.col("_g2"), "left")
          .join(comp, F.col("guest_id") == F.col("_g3"), "left")
          .join(acts, F.col("guest_id") == F.col("_g4"), "left"))
    return df.select("guest_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                     F.coalesce("spend", dec(0)).cast("decimal(18,2)").alias("spend"),
                     F.coalesce("complaints", F.lit(0)).cast("long").alias("complaints"),
                     F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                     F.greatest("_lo", "_lc", "_la").alias("last_activity"))
