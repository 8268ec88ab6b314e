"""Subscriptions: trial grants, paid extensions, status checks and route entitlements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.payments import payment_flatten, readable, settled_amounts

# What activating a pending user grants: the trial plan and its access ids.
TRIAL_PLAN_ID = 1
TRIAL_ACCESS_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9]
COMPLETED = "COMPLETED"


def _expiry(start: Column, days: Column) -> Column:
    return F.timestamp_add("DAY", days, start)


def subscription_apply(privileges: DataFrame, activations: DataFrame, payments: DataFrame,
                       plans: DataFrame) -> DataFrame:
    """Next privileges table after activations and payments.

    An activation (tenant_id, privilege_id, activated_at) grants the trial plan with
    access ids 1-9. A payment (tenant_id, privilege_id, plan_id, plan_multiplier,
    capture_status, order_status, paid_at) counts only when capture and order are
    both COMPLETED. Each event sets the expiry to its time plus duration x multiplier
    days, replacing the old expiry; the latest event per privilege wins. An activation
    without a privilege creates one; a payment alone doesn't.
    """
    trial = activations.select("tenant_id", "privilege_id", F.lit(TRIAL_PLAN_ID).cast("bigint").alias("plan_id"),
                               F.lit(1).alias("plan_multiplier"), F.col("activated_at").alias("at"),
                               F.array(*[F.lit(a).cast("bigint") for a in TRIAL_ACCESS_IDS]).alias("grant_ids"))
    paid = payments.filter((F.col("capture_status") == COMPLETED) & (F.col("order_status") == COMPLETED)).select(
        "tenant_id", "privilege_id", "plan_id", "plan_multiplier", F.col("paid_at").alias("at"),
        F.lit(None).cast("array<bigint>").alias("grant_ids"))
    events = trial.unionByName(paid).join(plans.select("plan_id", "duration_days"), "plan_id", "left")
    last = events.groupBy("tenant_id", "privilege_id").agg(
        F.max_by(F.struct("plan_id", "plan_multiplier", "at", "duration_days", "grant_ids"), F.col("at")).alias("e"),
        F.max("grant_ids").alias("grants"))
    joined = (privileges.withColumn("known", F.lit(True)).join(last, ["tenant_id", "privilege_id"], "full")
              .filter("known or grants is not null"))
    hit = F.col("e").isNotNull()
    return joined.select(
        "tenant_id", "privilege_id",
        F.when(hit, F.col("e.plan_id")).otherwise(F.col("plan_id")).alias("plan_id"),
        F.when(hit, F.col("e.plan_multiplier")).otherwise(F.col("plan_multiplier")).alias("plan_multiplier"),
        F.when(hit, F.col("e.at")).otherwise(F.col("subscribed_at")).alias("subscribed_at"),
        F.when(hit, _expiry(F.col("e.at"), F.col("e.duration_days") * F.col("e.plan_multiplier")))
        .otherwise(F.col("expires_at")).alias("expires_at"),
        F.coalesce("grants", "access_ids").alias("access_ids"))


def subscription_status(privileges: DataFrame, plans: DataFrame, as_of: Column) -> DataFrame:
    """Whether each subscription is valid on ``as_of``: at or before start plus the plan's days."""
    joined = privileges.join(plans.select("plan_id", "duration_days"), "plan_id", "left")
    ends = _expiry(F.col("subscribed_at"), F.col("duration_days"))
    return joined.select("tenant_id", "privilege_id", "plan_id", "subscribed_at", ends.alias("valid_until"),
                         F.coalesce(as_of <= ends, F.lit(False)).alias("is_valid"))


def user_entitlements(users: DataFrame, privileges: DataFrame, access: DataFrame) -> DataFrame:
    """Each user's permitted routes and access expiry, one row per (user, route)."""
    granted = (users.select("tenant_id", "user_id", "privilege_id")
               .join(privileges.select("tenant_id", "privilege_id", "expires_at", "access_ids"),
                     ["tenant_id", "privilege_id"], "inner")
               .select("tenant_id", "user_id", "expires_at", F.explode("access_ids").alias("access_id")))
    return granted.join(access.select("access_id", "route"), "access_id", "inner") \
        .select("tenant_id", "user_id", "access_id", "route", "expires_at")


def _first_reason(*checks: tuple[str, Column]) -> Column:
    """The first reason whose condition holds; null if none does."""
    return F.coalesce(*[F.when(broken, F.lit(reason)) for reason, broken in checks])


def judged_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Subscription orders with their flattened documents, and the ``reason`` why one doesn't count.

    Orders without a document activate a trial for a known user. The others are payments, which
    count for users with such an activation if order and capture are completed.
    """
    buyers = users.select("tenant_id", "user_id", "privilege_id").distinct()
    flat = payment_flatten(readable(orders.withColumn("is_trial", F.col("document").isNull()), "document"), "document")
    trial = F.col("is_trial")
    own = flat.join(buyers, ["tenant_id", "user_id"], "left").withColumn("reason", _first_reason(
        ("no duration", F.col("duration_days").isNull()), ("unknown buyer", F.col("privilege_id").isNull()),
        ("unreadable", ~trial & ~F.col("is_readable")), ("not completed", ~trial & ~F.col("completed"))))
    activated = own.filter("is_trial and reason is null").select("tenant_id", "user_id").distinct().withColumn("activated", F.lit(True))
    return own.join(activated, ["tenant_id", "user_id"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("activated").isNull(), "not activated"))).drop("activated")


def renewed_subscriptions(judged: DataFrame) -> DataFrame:
    """Plan, start and expiry of each activated user, as the latest order that counts sets them."""
    last = F.max(F.struct(F.col("received_at").alias("started_at"), "order_id", "plan_id", "privilege_id", "duration_days")).alias("o")
    return judged.filter("reason is null").groupBy("tenant_id", "user_id").agg(last).select(
        "tenant_id", "user_id", "o.privilege_id", "o.plan_id", "o.started_at",
        F.timestamp_add("HOUR", F.col("o.duration_days") * 24, F.col("o.started_at")).alias("expires_at"), "o.order_id")


def judged_payments(orders: DataFrame) -> DataFrame:
    """Paid orders with their exact amounts, and the ``reason`` why one is no payment."""
    paid = settled_amounts(readable(orders.filter("document is not null"), "document"), "document")
    done = (F.col("order_status") == COMPLETED) & (F.col("capture_status") == COMPLETED)
    lacking = F.greatest(*[F.col(c).isNull() for c in ("gross", "fee", "net", "currency")])
    return paid.withColumn("reason", _first_reason(
        ("unreadable", ~F.col("is_readable")), ("not completed", ~F.coalesce(done, F.lit(False))), ("no amounts", lacking)))


def revenue(judged: DataFrame) -> DataFrame:
    """Exact sums per UTC month, plan and currency, with the payments that were their buyer's first."""
    group = ["month", "plan_id", "currency"]
    payments = judged.filter("reason is null").withColumn("month", F.date_format("received_at", "yyyy-MM"))
    firsts = (payments.groupBy("tenant_id", "user_id").agg(F.min(F.struct("received_at", "order_id", *group)).alias("p"))
              .groupBy(*[F.col(f"p.{c}").alias(c) for c in group]).agg(F.count("*").alias("first_payments")))
    sums = payments.groupBy(*group).agg(F.count("*").alias("payments"), *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("gross", "fee", "net")])
    return sums.join(firsts, group, "left").select(
        *group, "payments", F.coalesce("first_payments", F.lit(0)).alias("first_payments"), "gross", "fee", "net")
