"""Distributed bootstrap confidence interval for the mean of a dataset too large for one task."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import SEED
from qrelmill.workspace import checkpoint

BLOCK_ROWS = 50_000

# Decimal sums are exact, so they do not depend on row order.
EXACT_DECIMAL_TYPE = "decimal(38, 18)"


def bootstrap_mean(
    df: DataFrame,
    key_col: str,
    value_col: str,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row with the row count `n`, the `mean` of `value_col` and its percentile interval (`low`, `high`).

    Each resample draws exactly `n` rows with replacement. Rows are hashed into blocks by `key_col`,
    which must be unique. A multinomial draw, which every task reproduces from the seed, allocates a
    resample's rows across the blocks; each block's task then samples and sums that many values.
    """
    values = checkpoint(
        df.select(key_col, F.col(value_col).cast("double").alias("value"))
    )
    n, total, min_value, max_value = values.agg(
        F.count("*"),
        F.sum(F.col("value").cast(EXACT_DECIMAL_TYPE)),
        F.min("value"),
        F.max("value"),
    ).first()
    if not n:
        return values.agg(
            F.count("*").alias("n"),
            *(F.avg("value").alias(name) for name in ("mean", "low", "high")),
        )

    blocks = values.select(
        F.pmod(F.xxhash64(key_col), F.lit(ceil(n / block_rows))).alias("block"), "value"
    )
    block_probs = np.zeros(ceil(n / block_rows))
    for block, row_count in blocks.groupBy("block").count().collect():
        block_probs[block] = row_count / n

    def resample_block(group_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(group_key[0])
        shared_rng = np.random.default_rng([seed, 0])
        rng = np.random.default_rng([seed, 1, block])
        pool = np.sort(pdf["value"].to_numpy())
        sums = [
            rng.choice(pool, shared_rng.multinomial(n, block_probs)[block]).sum()
            for _ in range(num_resamples)
        ]
        return pd.DataFrame({"resample": np.arange(num_resamples), "total": sums})

    means = (
        blocks.groupBy("block")
        .applyInPandas(resample_block, "resample bigint, total double")
        .groupBy("resample")
        .agg(
            (F.sum(F.col("total").cast(EXACT_DECIMAL_TYPE)).cast("double") / n).alias(
                "mean"
            )
        )
    )
    tail_prob = (1 - confidence) / 2
    bounds = {
        "low": F.percentile("mean", tail_prob),
        "high": F.percentile("mean", 1 - tail_prob),
    }
    return means.agg(
        F.lit(n).cast("bigint").alias("n"),
        F.lit(float(total / n)).alias("mean"),
        *(
            F.least(F.greatest(bound, F.lit(min_value)), F.lit(max_value)).alias(name)
            for name, bound in bounds.items()
        ),
    )
