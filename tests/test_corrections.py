"""Tests for applying source updates and deletes to the warehouse or its SCD Type 2 history."""

from datetime import date

import pytest
from reelmart.sources.extracts import Extracts
from reelmart.warehouse.history import MEMBER_HISTORY, record_member_versions
from tests.support import make_records, collect_sorted_rows, write_extracts


def snapshot_store(store):
    return {name: collect_sorted_rows(store.read(name)) for name in store.table_names()}


def test_scd2_history_tracks_updates_deletes_and_reinserts(spark, store, tmp_path):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))

    def load_members(run_date, *members):
        tables = {"members": make_records("user_id country bio", *members)}
        source_dir = write_extracts(
            tmp_path / f"extract-{len(list(tmp_path.iterdir()))}", tables
        )
        return record_member_versions(Extracts(spark, source_dir), store, run_date)

    assert load_members(january, (1, None, "a"), (2, "UK", "a"), (3, "US", "a")) == 3
    assert load_members(february, (1, "", "a"), (3, "US", "a new bio")) == 3
    assert load_members(march, (1, "", "a"), (2, "UK", "a"), (3, "US", "a")) == 1
    assert load_members(march, (1, "", "a"), (2, "UK", "a"), (3, "US", "a")) == 0
    with pytest.raises(ValueError, match="2025-03-01"):
        load_members(february)
    columns = (
        "member_key",
        "user_id",
        "version",
        "country",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert collect_sorted_rows(store.read(MEMBER_HISTORY), *columns) == [
        (1, 1, 1, None, january, february, False),
        (2, 2, 1, "UK", january, february, False),
        (3, 3, 1, "US", january, None, True),
        (4, 1, 2, "", february, None, True),
        (5, 2, 2, "UK", march, None, True),
    ]
