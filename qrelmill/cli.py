"""Build, maintain and use the evaluation data of a media search service.

A SOURCE is the path of a Parquet table, or "catalog:" followed by a table's name. A DATABASE is a JSON
file with a JDBC "url", a "table", and any connection properties such as "user" and "password".
"""

import inspect
import json
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from qrelmill.datasets import find_datasets
from qrelmill.operators.judgments import extract_judgments
from qrelmill.plans import (
    candidates,
    evaluation_table,
    fetching,
    judgments,
    labeling,
    release,
    term_history,
)
from qrelmill.session import build_session
from qrelmill.sources.candidate_files import read_validated_records
from qrelmill.sources.inputs import scan, scan_entity_snapshot, scan_search_log
from qrelmill.sources.search_service import (
    HttpSearchService,
    RecordedSearchService,
    SearchService,
)
from qrelmill.sources.sql_tables import JdbcTable, check_table_name
from qrelmill.streaming.job import read_file_stream
from qrelmill.streaming.ratings import JudgmentUpdates, VoteConsensus
from qrelmill.streaming.responses import ResponseTriage
from qrelmill.streaming.searches import (
    BadResultsShown,
    HourlyTraffic,
    SearchIngest,
    SearchSessions,
)
from qrelmill.streaming.terms import TermSample, TermStats

STREAM_JOBS = {
    "search-ingest": SearchIngest,
    "hourly-traffic": HourlyTraffic,
    "search-sessions": SearchSessions,
    "bad-results-shown": BadResultsShown,
    "term-stats": TermStats,
    "term-sample": TermSample,
    "response-triage": ResponseTriage,
    "vote-consensus": VoteConsensus,
    "judgment-updates": JudgmentUpdates,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Wrong arguments end the program with a message and status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.run is list_datasets:
        list_datasets()
        return
    try:
        args.run(spark or build_session(), args)
    except (ArgumentTypeError, FileExistsError) as refusal:
        parser.error(str(refusal))


def collect_candidates(spark: SparkSession, args: Namespace) -> None:
    """Sample logged searches and write a CSV of their results for people to rate."""
    candidates.collect_candidates(
        *_load_collection_inputs(spark, args), args.output, _build_sample_design(args)
    )


def load_labeling(spark: SparkSession, args: Namespace) -> None:
    """Replace the labeling table by the records of candidate CSV files."""
    labeling.load_labeling_table(spark, args.csv, args.database, args.rejects)


def export_labeling(spark: SparkSession, args: Namespace) -> None:
    """Write MySQL scripts that replace the labeling table by the records of candidate CSV files."""
    labeling.export_labeling_scripts(spark, args.csv, args.table, args.output)


def collect_and_load(spark: SparkSession, args: Namespace) -> None:
    """Collect candidates, then load the CSV into the labeling table."""
    labeling.collect_and_load(
        *_load_collection_inputs(spark, args),
        args.output,
        args.database,
        _build_sample_design(args),
    )


def combine_candidates(spark: SparkSession, args: Namespace) -> None:
    """Combine candidate CSV files into one data set with search ids that do not collide."""
    labeling.combine_candidate_files(
        read_validated_records(spark, args.csv), args.output
    )


def merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Fill the labeling table's ratings from the raters' votes."""
    labeling.merge_ratings(scan(spark, args.votes, "rater_votes"), args.database)


def fetch_answers(spark: SparkSession, args: Namespace) -> None:
    """Store the service's answer to every logged search. Run it again to resume."""
    fetching.fetch_all_responses(
        scan_search_log(spark, args.log),
        _build_search_service(spark, args),
        args.output,
        args.instalments,
    )


def evaluate_synonyms(spark: SparkSession, args: Namespace) -> None:
    """Ask for every rated search with synonyms on and off, and score the answers. Run it again to resume."""
    rated_results = scan(spark, args.rated_results, "rated_results")
    fetching.evaluate_synonyms(
        rated_results, _build_search_service(spark, args), args.output, args.instalments
    )


def release_ratings(spark: SparkSession, args: Namespace) -> None:
    """Publish the ratings of all sources as one evaluation data set in a new folder."""
    release.release_evaluation_set(spark, args.data_dir, args.snapshot, args.output)


def gather_judgments(spark: SparkSession, args: Namespace) -> None:
    """Write one snapshot's judgments to a new Parquet folder."""
    judgments.gather_judgments(
        spark, args.entities, args.snapshot, args.output, args.ids
    )


def backfill_judgments(spark: SparkSession, args: Namespace) -> None:
    """Write the judgments of all snapshots that the output does not have yet."""
    judgments.backfill_judgments(spark, args.entities, args.output, args.rebuild)


def publish_judgments(spark: SparkSession, args: Namespace) -> None:
    """Replace a SQL table by the judgments that fit the evaluation tool's schema."""
    evaluation_table.publish_judgments(
        _load_judgments(spark, args), args.database, args.rejects
    )


def merge_judgments(spark: SparkSession, args: Namespace) -> None:
    """Merge one snapshot's judgments into the stored evaluation table."""
    table = evaluation_table.get_or_create_evaluation_table(
        scan(spark, args.rated_results, "rated_results"), args.output
    )
    evaluation_table.merge_judgments(_load_judgments(spark, args), table).groupBy(
        "action"
    ).count().show()


def update_term_history(spark: SparkSession, args: Namespace) -> None:
    """Merge the log's finished days into the stored term statistics."""
    history = term_history.TermHistory(spark, args.output)
    history.update(scan_search_log(spark, args.log), args.before, args.days_per_batch)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the Parquet files that land in a folder. Run it again to resume."""
    job_class, settings = STREAM_JOBS[args.job], {}
    if job_class is BadResultsShown:
        if not args.rated_results:
            raise ArgumentTypeError(f"{args.job} needs --rated-results")
        settings["rated_results"] = scan(spark, args.rated_results, "rated_results")
    events = read_file_stream(
        spark, args.landing, job_class.table, args.files_per_batch
    )
    job_class(spark, args.output, **settings).start(
        events, args.every
    ).awaitTermination()


def dataset(spark: SparkSession, args: Namespace) -> None:
    """Compute a report, model or other dataset from a data folder, and show or save it."""
    function = find_datasets()[args.name]
    result = function(spark, args.data_dir, **_parse_options(function, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def list_datasets() -> None:
    """Name the datasets, and say what each holds."""
    for name, function in find_datasets().items():
        print(f"{name:34}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "qrelmill", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *sources: str) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in sources:
            sub.add_argument(name, required=True, metavar="SOURCE")
        return sub

    collect = command(collect_candidates, "--log", "--blocklist")
    load = command(load_labeling)
    export = command(export_labeling)
    both = command(collect_and_load, "--log", "--blocklist")
    combine = command(combine_candidates)
    ratings = command(merge_ratings, "--votes")
    fetch = command(fetch_answers, "--log")
    evaluate = command(evaluate_synonyms, "--rated-results")
    releasing = command(release_ratings)
    gather = command(gather_judgments, "--entities")
    backfill = command(backfill_judgments, "--entities")
    publish = command(publish_judgments, "--entities")
    merge = command(merge_judgments, "--entities", "--rated-results")
    history = command(update_term_history, "--log")
    streaming = command(stream)
    show = command(dataset)
    command(list_datasets)

    writers = (
        collect,
        export,
        both,
        combine,
        fetch,
        evaluate,
        releasing,
        gather,
        backfill,
        merge,
        history,
        streaming,
    )
    for sub in writers:
        sub.add_argument("--output", required=True, type=_path, metavar="FOLDER")
    for sub in (load, export, combine):
        sub.add_argument(
            "--csv",
            required=True,
            type=_path,
            metavar="PATH",
            help="a CSV file or a folder of them",
        )
    for sub in (load, both, ratings, publish):
        sub.add_argument(
            "--database", required=True, type=_jdbc_table, metavar="DATABASE"
        )
    for sub in (load, publish):
        sub.add_argument(
            "--rejects",
            required=True,
            type=_path,
            metavar="FOLDER",
            help="for the rows set aside",
        )
    for sub in (releasing, gather, publish, merge):
        sub.add_argument("--snapshot", required=True)
    for sub in (collect, both, fetch, evaluate):
        service = sub.add_mutually_exclusive_group(required=True)
        service.add_argument(
            "--endpoint", type=_endpoint, metavar="URL", help="the live search service"
        )
        service.add_argument(
            "--recorded",
            metavar="SOURCE",
            help="recorded responses that stand in for it",
        )
        sub.add_argument(
            "--parallelism",
            type=_positive,
            default=4,
            help="live calls under way at once",
        )
    for sub in (collect, both):
        usual = candidates.SampleDesign()
        sub.add_argument(
            "--terms", type=_positive, default=usual.terms, help="terms to draw"
        )
        sub.add_argument(
            "--top", type=_positive, default=usual.top, help="hits to ask for per term"
        )
        sub.add_argument(
            "--keep", type=_positive, default=usual.keep, help="hits to draw per term"
        )
        sub.add_argument("--seed", type=int, default=usual.seed)
    for sub in (fetch, evaluate):
        sub.add_argument(
            "--instalments",
            type=_positive,
            default=100,
            help="how often to store the answers",
        )

    export.add_argument("--table", required=True, type=_table_name, metavar="NAME")
    releasing.add_argument("data_dir", metavar="DATA_DIR")
    gather.add_argument("--ids", choices=["unique", "dense"], default="unique")
    backfill.add_argument(
        "--rebuild", nargs="+", default=[], metavar="SNAPSHOT", help="write these again"
    )
    history.add_argument(
        "--before",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        metavar="DATE",
    )
    history.add_argument("--days-per-batch", type=_positive, default=1)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument("--landing", required=True, type=_path, metavar="SOURCE")
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; without it, catch up and end',
    )
    streaming.add_argument("--files-per-batch", type=_positive)
    streaming.add_argument("--rated-results", metavar="SOURCE")
    show.add_argument("name", choices=find_datasets(), metavar="NAME")
    show.add_argument("data_dir", metavar="DATA_DIR")
    show.add_argument("--set", nargs="+", default=[], metavar="OPTION=VALUE")
    show.add_argument(
        "--output", type=_path, metavar="FOLDER", help="a new Parquet folder"
    )
    return parser


def _load_collection_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, SearchService, DataFrame]:
    return (
        scan_search_log(spark, args.log),
        _build_search_service(spark, args),
        scan(spark, args.blocklist, "blocked_words"),
    )


def _build_search_service(spark: SparkSession, args: Namespace) -> SearchService:
    if args.endpoint:
        return HttpSearchService(args.endpoint, args.parallelism)
    return RecordedSearchService(scan(spark, args.recorded, "search_responses"))


def _build_sample_design(args: Namespace) -> candidates.SampleDesign:
    return candidates.SampleDesign(args.terms, args.top, args.keep, args.seed)


def _load_judgments(spark: SparkSession, args: Namespace) -> DataFrame:
    return extract_judgments(scan_entity_snapshot(spark, args.entities, args.snapshot))


def _parse_options(function: Callable, assignments: Sequence[str]) -> dict:
    """Read OPTION=VALUE texts as the function's optional parameters, typed like their defaults."""
    defaults = {
        p.name: p.default
        for p in inspect.signature(function).parameters.values()
        if p.default is not p.empty
    }
    options = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        try:
            options[name] = type(defaults[name])(value)
        except (KeyError, ValueError):
            raise ArgumentTypeError(
                f"cannot set {name} to {value!r}; the defaults are {defaults}"
            ) from None
    return options


def _jdbc_table(path: str) -> JdbcTable:
    try:
        settings = {
            name: str(value)
            for name, value in dict(json.loads(Path(path).read_text())).items()
        }
        return JdbcTable(settings.pop("url"), settings.pop("table"), settings)
    except KeyError as missing:
        raise ArgumentTypeError(f"{path} lacks {missing}") from None
    except (OSError, ValueError) as problem:
        raise ArgumentTypeError(f"{path}: {problem}") from None


def _table_name(name: str) -> str:
    try:
        check_table_name(name)
    except ValueError as problem:
        raise ArgumentTypeError(str(problem)) from None
    return name


def _endpoint(url: str) -> str:
    try:
        return HttpSearchService(url).endpoint
    except ValueError as problem:
        raise ArgumentTypeError(str(problem)) from None


def _path(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("a path cannot be empty")
    return text


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive integer")
    return int(text)
