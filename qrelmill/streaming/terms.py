"""Streaming jobs that incrementally maintain term statistics and a weighted sample of terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import SAMPLE_TERMS, SEED
from qrelmill.functions.randomness import exponential
from qrelmill.operators.requests import searches
from qrelmill.operators.terms import join_languages
from qrelmill.sources.stored_tables import KeyedTable
from qrelmill.streaming.job import StreamJob


class TermStats(StreamJob):
    """Maintains each term's frequency and languages in the state store and upserts the terms that change."""

    table = "search_log"
    reads_batch_once = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.terms = KeyedTable(
            spark,
            f"{folder}/terms",
            "term string, freq bigint, languages string",
            ["term"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        languages = join_languages(F.collect_set("lang")).alias("languages")
        return (
            searches(stream).groupBy("term").agg(F.count("ip").alias("freq"), languages)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.terms.version():
            self.terms.upsert(batch, batch_id)
        else:
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.terms.read()


class TermSample(StreamJob):
    """Maintains a traffic-weighted reservoir sample of `n` terms without keeping per-term counts.

    Each request gets an exponentially distributed sampling key (`wait`) derived from its ID. A term's
    minimum key is exponential with a rate equal to its request count, so the `n` terms with the smallest
    keys form a weighted sample without replacement. Duplicate requests get the same key and have no
    effect. The sample is the only state.
    """

    table = "search_log"

    def __init__(
        self, spark: SparkSession, folder: str, n: int = SAMPLE_TERMS, seed: int = SEED
    ):
        super().__init__(spark, folder)
        self.n, self.seed = n, seed
        self.sample = KeyedTable(
            spark, f"{folder}/sample", "term string, wait double", ["term"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        sampling_key = exponential(self.seed, "request", "request_id").alias("wait")
        return (
            searches(stream)
            .filter(F.col("ip").isNotNull())
            .select("term", sampling_key)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        sample = self.sample.read()
        sample_size, max_key = sample.agg(F.count("*"), F.max("wait")).first()
        candidates = (
            batch.filter(F.col("wait") <= max_key) if sample_size >= self.n else batch
        )
        min_keys = (
            sample.unionByName(candidates)
            .groupBy("term")
            .agg(F.min("wait").alias("wait"))
        )
        self.sample.replace(min_keys.orderBy("wait", "term").limit(self.n), batch_id)

    def result(self) -> DataFrame:
        return self.sample.read().select("term")


def stream_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search log as a stream and return each term's frequency and languages."""
    return TermStats.replay(spark, data_dir)


def stream_term_sample(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_TERMS, seed: int = SEED
) -> DataFrame:
    """Replay the search log as a stream and return a traffic-weighted sample of `n` terms."""
    return TermSample.replay(spark, data_dir, n=n, seed=seed)
