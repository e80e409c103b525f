"""Jobs over members, reviews, feedback, carts, loyalty points and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.time import instant
from ..operators import catalog as cat
from ..operators import guests as gs
from ..sources.sinks import RunOutput
from ..sources.tables import Tables


def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One member card per account."""
    return gs.member_profiles(Tables(spark, root).user_profiles)


def upcoming_birthdays(spark: SparkSession, root: str, as_of: str = "2026-03-14T12:00:00Z",
                       within: int = 30) -> DataFrame:
    """Days to each member's next birthday."""
    return gs.upcoming_birthdays(Tables(spark, root).user_profiles, instant(as_of), within)


def feedback_classification(spark: SparkSession, root: str) -> DataFrame:
    """Feedback classified by rating with anonymous contacts blanked."""
    return gs.classify_feedback(Tables(spark, root).app_actions)


def review_ranking(spark: SparkSession, root: str, sort_by: str = "helpful", rating: int | None = None,
                   limit: int | None = None) -> DataFrame:
    """Reviews ranked by helpful votes (or recency / rating)."""
    return gs.rank_reviews(Tables(spark, root).app_actions, sort_by, rating, limit)


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review count, mean, star shares and recommendation rate."""
    return gs.review_summary(Tables(spark, root).app_actions)


def satisfaction_scores(spark: SparkSession, root: str, target: float = 4.5) -> DataFrame:
    """Mean rating per feedback section against a target."""
    return gs.satisfaction_scores(Tables(spark, root).app_actions, target)


def membership_toggles(spark: SparkSession, root: str) -> DataFrame:
    """Current wishlists, likes, saves, interests and add-on picks."""
    return gs.membership_toggles(Tables(spark, root).app_actions)


def cart_replay(spark: SparkSession, root: str) -> DataFrame:
    """Final item quantities of every cart."""
    return gs.cart_state(Tables(spark, root).app_actions)


def loyalty_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every member's points ledger with running balance."""
    t = Tables(spark, root)
    return gs.loyalty_ledger(gs.loyalty_entries(t.guest_orders, t.catalog, t.app_actions))


def loyalty_tiers(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The tiers kept in the table at ``path``; without one, a table of the usual tiers is written and read."""
    if path is None:
        return RunOutput(spark, "loyalty_tiers").write(spark.createDataFrame(gs.DEFAULT_TIERS, gs.TIERS).coalesce(1), "tiers")
    return spark.read.schema(gs.TIERS).parquet(path)


def loyalty_status(spark: SparkSession, root: str, tiers: str | None = None) -> DataFrame:
    """Balance, lifetime points, tier and progress per member, by a table of tiers."""
    t = Tables(spark, root)
    return gs.loyalty_status(gs.loyalty_entries(t.guest_orders, t.catalog, t.app_actions), loyalty_tiers(spark, tiers))


def tier_changes(spark: SparkSession, root: str, tiers: str | None = None) -> DataFrame:
    """When each member rose or fell to another tier, by a table of tiers."""
    t = Tables(spark, root)
    ledger = gs.loyalty_ledger(gs.loyalty_entries(t.guest_orders, t.catalog, t.app_actions))
    return gs.tier_changes(ledger, loyalty_tiers(spark, tiers))


def referral_rewards(spark: SparkSession, root: str) -> DataFrame:
    """Friends referred and converted per referring member."""
    t = Tables(spark, root)
    return gs.referral_rewards(t.app_actions, t.guest_orders)


def guest_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, spend, complaints, reviews and last activity per guest account."""
    t = Tables(spark, root)
    return gs.guest_activity(t.user_profiles, t.guest_orders, t.catalog, t.complaints, t.app_actions)


def catalog_search(spark: SparkSession, root: str, query: str = "deluxe", category: str = "all",
                   featured_only: bool = False) -> DataFrame:
    """Guest-facing catalog filter."""
    return cat.search_catalog(Tables(spark, root).catalog, query, category, featured_only)


def stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Stock percentage and level per stocked item."""
    return cat.stock_levels(Tables(spark, root).catalog)


def offer_validity(spark: SparkSession, root: str, as_of: str = "2026-01-15T12:00:00Z") -> DataFrame:
    """Offer validity and time left at ``as_of``."""
    return cat.offer_validity(Tables(spark, root).catalog, instant(as_of))


def event_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Tickets sold, seats left and fill rate per event."""
    t = Tables(spark, root)
    return cat.event_attendance(t.catalog, t.guest_orders)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Carts left with items and never checked out, with their owner and value."""
    t = Tables(spark, root)
    return gs.abandoned_carts(t.app_actions, t.guest_orders, t.catalog)


def guest_identities(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and email addresses grouped by the person they belong to."""
    t = Tables(spark, root)
    return gs.guest_identities(t.user_profiles, t.complaints, t.guest_orders)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which catalog items guests order together, and how much more often than by chance."""
    t = Tables(spark, root)
    return cat.bought_together(t.guest_orders, t.catalog)
