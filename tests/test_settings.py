"""The recommended session settings apply to a builder without starting anything."""

from __future__ import annotations

from pyspark.sql import SparkSession

from freightlens.plans.settings import RECOMMENDED, with_recommended


def test_builder_carries_recommended_settings():
    builder = with_recommended(SparkSession.builder, shuffle_partitions=64)
    options = builder._options
    for key, value in RECOMMENDED.items():
        assert options[key] == value
    assert options["spark.sql.shuffle.partitions"] == "64"
