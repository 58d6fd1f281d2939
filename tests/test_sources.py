"""Test data sources: extracts, CSV exports and databases."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from reelmart.sources.extracts import AsOfSource, Extracts
from reelmart.sources.site import GENRES, MEMBERS
from reelmart.sources.table import Table
from tests.small_site import SMALL_SITE
from tests.support import collect_sorted_rows, write_extracts

TEXTS_TABLE = Table(
    "texts", {"id": "bigint", "text": "string", "tags": "array<string>"}, key=("id",)
)
ACCOUNTS_TABLE = Table(
    "accounts",
    {
        "id": "bigint",
        "name": "string",
        "born": "date",
        "pays": "boolean",
        "due": "decimal(18,6)",
    },
    key=("id",),
)


def test_as_of_source_excludes_later_and_undated_rows(spark, tmp_path):
    as_of_source = AsOfSource(
        Extracts(spark, write_extracts(tmp_path, SMALL_SITE)), date(2020, 1, 1)
    )
    assert collect_sorted_rows(as_of_source.read(MEMBERS), "user_id") == [(1,), (4,)]
    assert as_of_source.read(GENRES).count() == len(SMALL_SITE["genres"])
