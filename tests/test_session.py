"""Intermediate tables and when they are deleted."""

import os

import pytest

from amity.session import StoredRounds, checkpoint_folder, materialize, temporary_tables


def test_temporary_tables_go_and_results_stay(spark, scratch):
    tables = lambda: {p for p in os.listdir(checkpoint_folder(spark).removeprefix("file:")) if p.startswith("amity-")}
    before = tables()
    kept = StoredRounds(spark, "kept")
    with pytest.raises(ValueError), temporary_tables():
        half = materialize(spark.range(10), "half")
        with temporary_tables():
            StoredRounds(spark, "inner").store(half)
            result = kept.store(materialize(half, "more"))
            assert len(tables() - before) == 4
        assert len(tables() - before) == 2 and half.count() == 10
        raise ValueError
    assert len(tables() - before) == 1 and result.count() == 10
    kept.drop()
    outside = materialize(spark.range(3), "outside")
    assert len(tables() - before) == 1 and outside.count() == 3
