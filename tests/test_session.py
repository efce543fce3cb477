"""Tests for SparkSession helpers."""

import pytest

from sightline.session import get_broadcast_threshold, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("100", 100), ("2k", 2048), ("3MB", 3 * 2**20)]
)
def test_get_broadcast_threshold_parses_size_units(spark, text, size):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: text}):
        assert get_broadcast_threshold(spark) == size


def test_settings_are_restored_after_exception(spark):
    settings = {BROADCAST_THRESHOLD_KEY: "1", "spark.sql.shuffle.partitions": "3"}
    original_values = [spark.conf.get(key, None) for key in settings]
    with pytest.raises(RuntimeError), session_settings(spark, settings):
        raise RuntimeError
    assert (
        [spark.conf.get(key, None) for key in settings]
        == original_values
        == [None, "8"]
    )
