"""Atomic batch inserts into stored source tables, enforcing all declared constraints.

Defaults and generated ids are applied first. Primary key, unique and foreign key constraints are
then checked against both the batch itself and the existing data.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.conditions import any_null, any_of, first_matching_label
from reelmart.operators.constraints import ConstraintError, check_foreign_key
from reelmart.operators.joins import (
    lookup_join,
    materialize_if_large,
    prune_to_batch_keys,
)
from reelmart.operators.ranking import assign_surrogate_keys
from reelmart.runtime.scratch import materialize
from reelmart.runtime.session import run_concurrently
from reelmart.sources.site import LOG_ENTRIES, MEMBERS, REVIEWS, SOURCE_INSERTS
from reelmart.sources.store import TableStore
from reelmart.sources.table import Table

PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
# In dependency order: parent tables before child tables.
UPLOAD_TARGETS = (MEMBERS, REVIEWS, LOG_ENTRIES)
# The outcome of each uploaded row: its first violation and the key it was stored under, if any.
UPLOAD_RECEIPTS = Table(
    "upload_receipts",
    {
        **SOURCE_INSERTS.types_of("table_name", "insert_id", "batch_date"),
        "problem": "string",
        "stored": "boolean",
        "stored_id": "bigint",
    },
    key=("insert_id",),
)


def insert_checked(
    store: TableStore, table: Table, df: DataFrame, unchecked: Collection[str] = ()
) -> int:
    """Insert one batch, enforcing the source database's constraints, and return its row count.

    Args:
        unchecked: Foreign key columns to skip because their parent tables are intentionally not
            in the store.

    Raises:
        ConstraintError: A row violates a declared constraint. Nothing is inserted.
        LookupError: The parent table of a foreign key is missing from the store.
    """
    with store.transaction():
        store.create(table)
        keyed_df = _with_identity(store, table, table.conform(df), list(table.columns))
        flagged_df, rules = _flag_violations(store, table, keyed_df, unchecked)
        violation_flags = flagged_df.agg(
            *(F.bool_or(rule).alias(rule) for rule in rules)
        ).first()
        if violated_rules := [rule for rule in rules if violation_flags[rule]]:
            raise ConstraintError(f"{table.name}: {'; '.join(violated_rules)}")
        return store.insert_absent(table, flagged_df)


def apply_uploads(
    store: TableStore, uploads_df: DataFrame, targets: Sequence[Table] = UPLOAD_TARGETS
) -> None:
    """Insert each target table's batches, oldest first, and write a receipt for every uploaded row.

    A batch is the set of rows sharing a ``table_name`` and ``batch_date``. A rejected batch does
    not block later ones. Each batch is committed together with its receipts, so reruns skip it.

    All pending batches for a target are validated against that table and its parents in one pass.
    Each batch then only needs to be checked against the rows inserted by the preceding batches.
    """
    store.create(UPLOAD_RECEIPTS, *targets)
    batch_key = ["table_name", "batch_date"]
    processed_df = store.read(UPLOAD_RECEIPTS).select(*batch_key).distinct()
    pending_df = (
        uploads_df.select(*batch_key)
        .distinct()
        .join(processed_df, batch_key, "left_anti")
    )
    pending_batches = pending_df.collect()
    for table in targets:
        batch_dates = sorted(
            batch_date for name, batch_date in pending_batches if name == table.name
        )
        if not batch_dates:
            continue
        incoming_df = _select_upload_batches(uploads_df, table, batch_dates)
        existing_paths = store.paths(table)
        flagged_df, rules = _flag_violations(
            store, table, incoming_df, batch_column="batch_date"
        )
        for batch_date in batch_dates:
            with store.transaction():
                batch_df = flagged_df.filter(F.col("batch_date") == batch_date)
                _apply_batch(
                    store,
                    table,
                    batch_df,
                    rules,
                    store.read_added(table, existing_paths),
                )


def _select_upload_batches(
    uploads_df: DataFrame, table: Table, batch_dates: list[date]
) -> DataFrame:
    """Select batches and conform them to the target schema, using defaults for omitted flags."""
    batches_df = uploads_df.filter(
        (F.col("table_name") == table.name) & F.col("batch_date").isin(batch_dates)
    )
    flag_columns = {
        name: F.when(F.isnull("flags"), default).otherwise(F.col("flags")[name])
        for name, default in table.defaults.items()
    }
    metadata_types = SOURCE_INSERTS.types_of("table_name", "insert_id", "batch_date")
    return table.extended(**metadata_types).conform(
        batches_df.withColumns(flag_columns)
    )


def _apply_batch(
    store: TableStore,
    table: Table,
    batch_df: DataFrame,
    rules: dict[str, str],
    added_df: DataFrame,
) -> None:
    """Insert or reject a batch that was validated before the rows in ``added_df`` were stored."""
    keyed_df = materialize(
        _with_identity(store, table, batch_df, ["insert_id"]), "batch"
    )
    flagged_df = _flag_new_conflicts(table, keyed_df, added_df)
    violations_by_kind = {
        kind: any_of(F.col(rule) for rule in rules if rules[rule] == kind)
        for kind in (PRIMARY_KEY, UNIQUE, FOREIGN_KEY)
    }
    is_valid = flagged_df.filter(any_of(violations_by_kind.values())).isEmpty()
    receipt_columns = {
        "problem": first_matching_label(violations_by_kind),
        "stored": F.lit(is_valid),
        "stored_id": F.col(*table.key) if is_valid else F.lit(None),
    }
    writes = [
        (
            UPLOAD_RECEIPTS,
            (keyed_df if is_valid else flagged_df).withColumns(receipt_columns),
        )
    ]
    if is_valid:
        writes.append((table, keyed_df))
    insert_tasks = {
        target.name: partial(store.insert_absent, target, df) for target, df in writes
    }
    run_concurrently(store.spark, insert_tasks)


def _with_identity(
    store: TableStore, table: Table, df: DataFrame, order_by: list[str]
) -> DataFrame:
    return (
        assign_surrogate_keys(df, *table.key, order_by, store.read(table))
        if table.identity
        else df
    )


def _flag_violations(
    store: TableStore,
    table: Table,
    df: DataFrame,
    unchecked: Collection[str] = (),
    batch_column: str | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows with a violation flag column per rule, and each rule's constraint kind.

    Violating values are found by aggregation, so frequent values do not become hot keys. Rows with
    different ``batch_column`` values do not conflict with each other. A key that has not been
    generated yet violates no rule, since it will be higher than all existing keys.
    """
    existing_df = store.read(table)
    key_columns = list(table.key)
    batch_id = F.col(batch_column) if batch_column else F.lit("all")
    violations = {
        rule: (kind, _find_unique_violations(df, existing_df, columns, batch_id))
        for rule, (kind, columns) in _uniqueness_rules(table).items()
    }
    for column, parent in table.parents.items():
        if column not in unchecked:
            fk_results_df = check_foreign_key(
                df, column, store.read(parent), *parent.key
            )
            orphan_keys_df = fk_results_df.filter("violated").select(column)
            violations[f"{column} is not in {parent.name}"] = (
                FOREIGN_KEY,
                orphan_keys_df,
            )

    flagged_df = df
    for rule, (kind, values_df) in violations.items():
        lookup_df = materialize_if_large(values_df).withColumn(rule, F.lit(True))
        default_flag = (
            any_null(key_columns)
            if kind == PRIMARY_KEY and not table.identity
            else F.lit(False)
        )
        flagged_df = lookup_join(
            flagged_df,
            lookup_df,
            values_df.drop("_batches").columns,
            "left",
            skew_of=df,
        )
        is_violated = (
            F.col(rule)
            if kind == FOREIGN_KEY
            else F.array_contains("_batches", batch_id)
        )
        flagged_df = flagged_df.withColumn(
            rule, F.coalesce(is_violated, default_flag)
        ).drop("_batches")
    return materialize(flagged_df, "judged"), {
        rule: kind for rule, (kind, _) in violations.items()
    }


def _flag_new_conflicts(
    table: Table, batch_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Flag conflicts with rows inserted since validation, which are assumed to be duplicate-free."""
    flagged_df = batch_df
    for rule, (_, columns) in _uniqueness_rules(table).items():
        added_keys_df = prune_to_batch_keys(added_df, batch_df, columns).select(
            *columns, F.lit(True).alias("_taken")
        )
        flagged_df = lookup_join(
            flagged_df,
            added_keys_df,
            columns,
            "left",
            skew_of=batch_df,
            row_id="insert_id",
        )
        flagged_df = flagged_df.withColumn(rule, F.coalesce("_taken", rule)).drop(
            "_taken"
        )
    return flagged_df


def _uniqueness_rules(table: Table) -> dict[str, tuple[str, list[str]]]:
    """Map each primary key or unique rule to its constraint kind and columns."""
    unique_rules = {f"{column} repeats": (UNIQUE, [column]) for column in table.unique}
    return {
        "the key is null or repeats": (PRIMARY_KEY, list(table.key)),
        **unique_rules,
    }


def _find_unique_violations(
    df: DataFrame, existing_df: DataFrame, columns: list[str], batch_id: Column
) -> DataFrame:
    """Return non-null values that are duplicated within a batch or already stored.

    The ``_batches`` column lists the batches in which each value violates the constraint.
    """
    incoming_keys_df = df.select(*columns).dropna()
    existing_keys_df = (
        prune_to_batch_keys(existing_df, incoming_keys_df, columns)
        .select(*columns)
        .dropna()
    )
    all_keys_df = incoming_keys_df.withColumn("_new", F.lit(True)).union(
        existing_keys_df.withColumn("_new", F.lit(False))
    )
    is_duplicate = (F.bool_or("_new") & (F.count("*") > 1)).alias("_shared")
    candidates_df = all_keys_df.groupBy(*columns).agg(
        is_duplicate, F.bool_or(~F.col("_new")).alias("_stored")
    )
    return (
        df.groupBy(batch_id.alias("_batch"), *columns)
        .agg(F.count("*").alias("_times"))
        .join(candidates_df.filter("_shared"), columns)
        .filter("_stored OR _times > 1")
        .groupBy(*columns)
        .agg(F.collect_list("_batch").alias("_batches"))
    )
