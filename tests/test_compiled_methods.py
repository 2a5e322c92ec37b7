"""Tests that the codegen huge method limit is applied during actions and the session config is restored."""

import pytest

from riskloom.runtime import HUGE_METHOD_LIMIT_KEY, checkpoint, run_concurrently


def test_huge_method_limit_is_temporary_and_respects_session_override(spark, setting):
    def get_limit_after_nested_action():
        checkpoint(spark.range(1))
        return spark.conf.get(HUGE_METHOD_LIMIT_KEY)

    assert run_concurrently(spark, {"limit": get_limit_after_nested_action}) == {
        "limit": "8000"
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"failing": lambda: 1 / 0})
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    setting(HUGE_METHOD_LIMIT_KEY, 20_000)
    assert run_concurrently(spark, {"limit": get_limit_after_nested_action}) == {
        "limit": "20000"
    }
