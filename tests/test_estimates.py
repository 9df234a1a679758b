"""Check that sketch and resampling estimates are within their stated error bounds."""

from math import ceil, floor

import numpy as np
import pytest
from qrelmill.operators.resampling import bootstrap_mean
from qrelmill.reports.quality import synonym_effect_bootstrap
from qrelmill.reports.quality_sql import SEARCH_QUALITY_METRICS_SQL
from tests.building import request
from tests.comparing import run_sql


def assert_normal_interval(row, values):
    n, mean, ci_low, ci_high = row
    std_error = np.std(values, ddof=1) / np.sqrt(len(values))
    assert (n, mean) == (len(values), pytest.approx(np.mean(values)))
    assert (ci_low, ci_high) == pytest.approx(
        (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.4 * std_error
    )


def test_synonym_gain_interval_matches_normal_approximation(spark, large_sample_dir):
    gains_sql = f"""
        WITH metrics AS ({SEARCH_QUALITY_METRICS_SQL})
        SELECT avg(a.average_precision - b.average_precision)
        FROM metrics a JOIN metrics b USING (term, language) WHERE a.synonyms AND NOT b.synonyms GROUP BY term"""
    interval = synonym_effect_bootstrap(spark, large_sample_dir).first()
    assert_normal_interval(interval, run_sql(gains_sql, large_sample_dir)[0].to_numpy())


def test_bootstrap_over_many_blocks_is_accurate_and_deterministic(spark):
    values = np.random.default_rng(0).exponential(size=3000)
    df = spark.createDataFrame(
        list(enumerate(values.tolist())), "key int, value double"
    )
    interval = bootstrap_mean(df, "key", "value", block_rows=100).first()
    assert_normal_interval(interval, values)
    assert (
        interval
        == bootstrap_mean(df.repartition(5), "key", "value", block_rows=100).first()
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], (0, None, None, None)), ([0.1] * 3, (3, 0.1, 0.1, 0.1))],
)
def test_bootstrap_handles_empty_and_constant_input(spark, values, expected):
    df = spark.createDataFrame(list(enumerate(values)), "key int, value double")
    assert bootstrap_mean(df, "key", "value").collect() == [expected]
