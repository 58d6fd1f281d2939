"""Test the warehouse job end to end on the small site dataset against hand-computed results."""

from dataclasses import replace
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from reelmart.operators.constraints import ConstraintError
from reelmart.plans.dimensions import FILM, MEMBER
from reelmart.sources.extracts import Extracts
from reelmart.sources.site import LOG_ENTRIES, MEMBERS
from reelmart.warehouse.dimensions import stage_dimensions
from tests.small_site import SMALL_SITE
from tests.support import write_extracts

RUN_DATE = date(2025, 2, 28)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return Extracts(spark, write_extracts(tmp_path_factory.mktemp("small"), SMALL_SITE))


def test_dimensions_are_staged_atomically(source, store):
    def stage_with_null_keys(tables):
        return FILM.stage(tables).withColumn("film_id", F.lit(None))

    with pytest.raises(ConstraintError, match="film_id"):
        stage_dimensions(
            source, store, [MEMBER, replace(FILM, stage=stage_with_null_keys)]
        )
    assert store.table_names() == []
