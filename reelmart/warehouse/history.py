"""Member history as a type 2 slowly changing dimension (SCD2).

The star schema has one row per member. This table keeps every version with its validity period,
for point-in-time lookups of a member's country or plan. It only captures changes that are visible
in the extracts.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.changes import DELETED, UNCHANGED, compare_versions
from reelmart.operators.joins import union_all
from reelmart.operators.ranking import add_global_row_number
from reelmart.plans.dimensions import MEMBER
from reelmart.runtime.scratch import materialize
from reelmart.sources.store import TableStore
from reelmart.sources.table import Source, Table

TRACKED_TABLE = MEMBER.staging_table
MEMBER_HISTORY = Table(
    "dim_member_history",
    {
        "member_key": "bigint",
        "user_id": "bigint",
        "version": "int",
        **TRACKED_TABLE.columns,
        "valid_from": "date",
        # Exclusive end date; null for the current version.
        "valid_to": "date",
        "is_current": "boolean",
    },
    key=("member_key",),
    required=("user_id", "version", "valid_from", "is_current"),
)


def record_member_versions(
    source: Source, store: TableStore, extract_date: date
) -> int:
    """Merge a full extract into the member history and return the number of rows written.

    Closes the current version of updated or deleted members and opens a version for updated, new
    or returning members, in one transaction. Values are recorded as is, without imputation.

    Raises:
        ValueError: The history contains changes later than ``extract_date``.
    """
    with store.transaction():
        store.create(MEMBER_HISTORY)
        history_df = store.read(MEMBER_HISTORY)
        max_key, last_change_date = history_df.agg(
            F.max("member_key"), F.max(F.greatest("valid_from", "valid_to"))
        ).first()
        if last_change_date and extract_date < last_change_date:
            raise ValueError(
                f"the history goes up to {last_change_date}, after {extract_date}"
            )

        current_df = history_df.filter("is_current")
        extract_df = TRACKED_TABLE.conform(MEMBER.stage(source))
        diff_df = compare_versions(
            current_df.select(*TRACKED_TABLE.columns), extract_df, TRACKED_TABLE.key
        )
        changes_df = materialize(
            diff_df.filter(F.col("action") != UNCHANGED), "member-changes"
        )
        expired_df = current_df.join(changes_df, "user_id", "left_semi").withColumns(
            {"valid_to": F.lit(extract_date), "is_current": F.lit(False)}
        )
        new_versions_df = _build_next_versions(
            changes_df.filter(F.col("action") != DELETED), history_df, max_key or 0
        )
        new_versions_df = new_versions_df.withColumns(
            {"valid_from": F.lit(extract_date), "is_current": F.lit(True)}
        )
        return store.upsert(MEMBER_HISTORY, union_all([expired_df, new_versions_df]))


def _build_next_versions(
    members_df: DataFrame, history_df: DataFrame, max_key: int
) -> DataFrame:
    max_versions_df = history_df.groupBy("user_id").agg(
        F.max("version").alias("version")
    )
    numbered_df = add_global_row_number(
        members_df.join(max_versions_df, "user_id", "left"), ["user_id"], "member_key"
    )
    return numbered_df.withColumns(
        {
            "member_key": F.col("member_key") + max_key,
            "version": F.zeroifnull("version") + 1,
        }
    )
