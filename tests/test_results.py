"""The result store never overwrites and fails on a missing id."""

import pytest
from pyspark.errors import AnalysisException

from freightlanes.sources.results import ResultNotFound, read_result, write_result


def test_write_refuses_an_existing_id(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    write_result(df, scratch, "r1")
    with pytest.raises(AnalysisException):
        write_result(spark.createDataFrame([(2, "b")], "k int, v string"), scratch, "r1")
    assert [tuple(r) for r in read_result(spark, scratch, "r1").collect()] == [(1, "a")]


def test_missing_result_is_an_error(spark, scratch):
    with pytest.raises(ResultNotFound):
        read_result(spark, scratch, "nope")
