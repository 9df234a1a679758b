"""Search service clients, backed by live HTTP requests or a table of recorded responses."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import SEARCH_FLAGS, SYNONYMS_FLAG, TOP_HITS
from qrelmill.operators.ordering import get_latest_per_group
from qrelmill.operators.responses import CALL_ORDER, SEARCH_KEY
from qrelmill.sources import files, http_client
from qrelmill.sources.http_client import Transport, get_with_retries, http_get
from qrelmill.workspace import (
    bloom_filtered_joins,
    add_bloom_filter_predicate,
    checkpoint,
    estimate_size_bytes,
    materialize,
    make_temp_path,
)

# Pickle http_client by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(http_client)

# A searches DataFrame up to this size is well below Spark's broadcast threshold.
_FEW_SEARCHES_BYTES = 1024 * 1024


class SearchService(ABC):
    """Base class for search backends."""

    @abstractmethod
    def answer(self, searches: DataFrame, params: Column) -> DataFrame:
        """Add the response `status` and `body` for each row's URL parameter map. Both are null if the request fails."""

    def answer_instalments(
        self, searches: DataFrame, params: Column
    ) -> Iterator[DataFrame]:
        """Lazily fetch responses in batches, one per `instalment` value."""
        return (self.answer(batch_df, params) for batch_df in _instalments(searches))


def search_params(
    limit: int = TOP_HITS, flags: Mapping[str, str] = SEARCH_FLAGS
) -> Column:
    """Build a map column of URL parameters from each row's `term` and `language`."""
    params = {
        "search": F.col("term"),
        "uselang": F.col("language"),
        "limit": F.lit(str(limit)),
        **{name: F.lit(value) for name, value in flags.items()},
    }
    return F.map_from_arrays(F.lit(list(params)), F.array(*params.values()))


def fetch_results(
    df: DataFrame,
    service: SearchService,
    limit: int = TOP_HITS,
    flags: Mapping[str, str] = SEARCH_FLAGS,
) -> DataFrame:
    """Query the service once for each row's `term` and `language`, and add the response `status` and `body`."""
    return service.answer(df, search_params(limit, flags))


@dataclass(frozen=True)
class RecordedSearchService(SearchService):
    """Replays the latest recorded response for the same term, language and synonyms setting."""

    responses: DataFrame

    def answer_instalments(
        self, searches: DataFrame, params: Column
    ) -> Iterator[DataFrame]:
        """Look up all responses before batching, so extra batches do not add scans of the responses table.

        If `searches` is too large to broadcast, Bloom filters prune unrelated responses before the shuffles.
        """
        with bloom_filtered_joins(searches.sparkSession, searches.count()):
            return _instalments(self.answer(searches, params))

    def answer(self, searches: DataFrame, params: Column) -> DataFrame:
        """Match responses on their key and ordering columns first, so only the matched bodies are joined.

        If `searches` is small, such as after term sampling, the responses table is scanned but not shuffled.
        """
        join_keys = {
            "_term": params["search"],
            "_language": params["uselang"],
            "_synonyms": params[SYNONYMS_FLAG].eqNullSafe("1"),
        }
        keyed_searches = searches.withColumns(join_keys)
        calls = self.responses.select(*SEARCH_KEY, *CALL_ORDER).toDF(
            *join_keys, "_time", "_call"
        )
        if estimate_size_bytes(searches) <= _FEW_SEARCHES_BYTES:
            keyed_searches = checkpoint(keyed_searches)
            calls = calls.join(keyed_searches, list(join_keys), "left_semi")
        else:
            keyed_searches = add_bloom_filter_predicate(keyed_searches, "_term")
        latest = get_latest_per_group(calls, list(join_keys), ["_time", "_call"])
        joined = materialize(
            keyed_searches.join(latest, list(join_keys), "left").select(
                *searches.columns, "_call"
            )
        )
        bodies = self.responses.select(
            F.col("response_id").alias("_call"), "status", "body"
        )
        return (
            bodies.join(add_bloom_filter_predicate(joined, "_call"), "_call")
            .unionByName(
                joined.where(F.col("_call").isNull()), allowMissingColumns=True
            )
            .select(*searches.columns, "status", "body")
        )


@dataclass(frozen=True)
class HttpSearchService(SearchService):
    """Calls an HTTP endpoint from the executors, with at most `parallelism` concurrent requests."""

    endpoint: str
    parallelism: int = 4
    timeout: float = 30.0
    retries: int = 2
    backoff: float = 1.0
    transport: Transport = http_get

    def __post_init__(self):
        if urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError(
                f"the endpoint must be an http or https URL, not {self.endpoint!r}"
            )
        if self.parallelism < 1 or self.retries < 0:
            raise ValueError("parallelism must be positive, and retries not negative")

    def answer(self, searches: DataFrame, params: Column) -> DataFrame:
        """Eagerly send the requests, running them sequentially within each of `parallelism` tasks.

        Responses are checkpointed, so later actions do not resend requests. Requests are repeated only
        when a task is lost partway through and retried.
        """
        fetch = partial(
            get_with_retries,
            transport=self.transport,
            timeout=self.timeout,
            retries=self.retries,
            backoff=self.backoff,
        )

        @F.pandas_udf("status int, body string")
        def fetch_batch(urls: pd.Series) -> pd.DataFrame:
            responses = pd.DataFrame(
                [fetch(url) for url in urls], columns=["status", "body"]
            )
            return responses.astype({"status": "Int32"})

        responses_df = (
            searches.withColumn("_url", self._url(params))
            .repartition(self.parallelism, "_url")
            .withColumn("_answer", fetch_batch.asNondeterministic()("_url"))
        )
        return checkpoint(responses_df.select(*searches.columns, "_answer.*"))

    def _url(self, params: Column) -> Column:
        def encode_param(entry: Column) -> Column:
            return F.concat(
                F.url_encode(entry["key"]), F.lit("="), F.url_encode(entry["value"])
            )

        prefix = self.endpoint + ("&" if "?" in self.endpoint else "?")
        return F.concat(
            F.lit(prefix),
            F.array_join(F.transform(F.map_entries(params), encode_param), "&"),
        )


def _instalments(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly write the rows partitioned by `instalment`, and return a lazy iterator over the partitions."""
    spark = rows.sparkSession
    temp_dir = make_temp_path(rows.sparkSession, "instalments")
    rows.hint("rebalance", "instalment").write.partitionBy("instalment").parquet(
        temp_dir
    )
    partitions = [
        name
        for name in files.list_names(spark, temp_dir)
        if name.startswith("instalment=")
    ]
    return (
        spark.read.schema(rows.drop("instalment").schema).parquet(f"{temp_dir}/{name}")
        for name in partitions
    )
