"""Member dimension: one row per account, with a plan name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.attributes import UNKNOWN, paid_plan_name
from reelmart.operators.impute import FillRules
from reelmart.operators.joins import lookup_join
from reelmart.operators.ranking import first_per_key
from reelmart.sources.site import MEMBERS, SUBSCRIPTION_PLANS, SUBSCRIPTIONS
from reelmart.sources.table import Source

# Defaults for a null date of birth or join date.
DEFAULT_DATES = {"dob": date(1979, 9, 26), "joined_date": date(2014, 6, 4)}

MEMBER_FILL_RULES = FillRules(
    mode=("gender", "country", "state", "is_subscribed", "plan_name"),
    constant={"email": UNKNOWN, **DEFAULT_DATES},
)


def join_subscription_plans(source: Source) -> DataFrame:
    """Add ``plan_name`` to every subscription, leaving it null when no plan matches."""
    plans = source.read(SUBSCRIPTION_PLANS).select("plan_id", "plan_name")
    return lookup_join(
        source.read(SUBSCRIPTIONS), plans, "plan_id", "left", row_id="subscription_id"
    )


def stage_members(source: Source) -> DataFrame:
    """Stage members for cleaning. Paying members get the plan of their lowest subscription id.

    Subscriptions are deduplicated to one per member before the join to prevent fan-out.
    """
    subscriptions = join_subscription_plans(source).select(
        "user_id", "subscription_id", "plan_name"
    )
    first_subscriptions = first_per_key(subscriptions, ["user_id"], "subscription_id")
    return (
        source.read(MEMBERS)
        .join(first_subscriptions, "user_id", "left")
        .select(
            "user_id",
            "email",
            "dob",
            "gender",
            "country",
            "state",
            "joined_date",
            "is_subscribed",
            paid_plan_name(F.col("is_subscribed"), F.col("plan_name")).alias(
                "plan_name"
            ),
        )
    )
