"""Tests for temporary Spark session config overrides."""

from contextlib import ExitStack

from caskledger.session import session_setting


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    key = "spark.caskledger.someSetting"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(session_setting(spark, key, "1"))
        second.enter_context(session_setting(spark, key, "2"))
        first.close()
        assert spark.conf.get(key, None) == "2"
    assert spark.conf.get(key, None) is None
