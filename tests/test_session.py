import pytest

from tripmart.session import built_once, run_concurrently, settings


def test_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.ansi.enabled": "false"}
    with pytest.raises(ZeroDivisionError), settings(spark, overrides):
        assert overrides.items() <= spark.conf.getAll.items()
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [5, 0, 2]
    ) == [5, 0, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [5, 0, 2])


def test_expression_is_cached_per_argument(spark):
    build = built_once(lambda name: [name])
    assert build("a") is build("a")
    assert build("b") == ["b"]
