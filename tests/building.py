"""Row builders for the input tables. All search terms, titles and addresses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from qrelmill.defaults import SNAPSHOT
from qrelmill.schemas import INPUT_SCHEMAS

MONDAY = datetime(2021, 11, 29, tzinfo=UTC)
SECONDS_PER_DAY = 86_400

_id_counter = count(1)


def at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def request(
    term="cat",
    lang="en",
    ip="192.0.2.1",
    second=0,
    delay=0,
    hits=("Cat.jpg",),
    **changes,
) -> dict:
    """Build a request log row that passes every rule by default. Use `changes` to override fields."""
    params = {
        "search": term,
        "uselang": lang,
        "title": changes.pop("title", "Special:Search"),
    }
    headers = {"referer": changes.pop("referer", "https://example.org/index.php")}
    return {
        "request_id": next(_id_counter),
        "dt": at(second),
        "received_at": at(second + delay),
        "database": "commonswiki",
        "source": "web",
        "params": params,
        "http": {"client_ip": ip, "request_headers": headers},
        "hits": None if hits is None else [{"title": title} for title in hits],
        "geocoded_data": {"country": "XA"},
        **changes,
    }


def make_response_body(hits) -> str:
    return json.dumps({"__main__": {"result": {"hits": {"hits": hits}}}})


def hit(title, score) -> dict:
    return {"_source": {"title": title}, "_score": score}


def make_numbered_hits(n: int) -> list[dict]:
    return [hit(f"File {pos}.jpg", 100.0 - pos) for pos in range(n)]


def response(term="cat", language="en", hits=(), second=0, **changes) -> dict:
    return {
        "response_id": next(_id_counter),
        "term": term,
        "language": language,
        "synonyms": True,
        "fetched_at": at(second),
        "status": 200,
        "body": make_response_body(list(hits)),
        **changes,
    }


def claim(value, rank="preferred", prop="P18") -> dict:
    return {"mainSnak": {"property": prop, "dataValue": {"value": value}}, "rank": rank}


def entity(
    entity_id="Q1", claims=(), links=(("enwiki", "Cat"),), snapshot=SNAPSHOT, typ="item"
) -> dict:
    return {
        "id": entity_id,
        "typ": typ,
        "snapshot": snapshot,
        "claims": None if claims is None else list(claims),
        "siteLinks": (
            None
            if links is None
            else [link and {"site": link[0], "title": link[1]} for link in links]
        ),
    }


def vote(
    rater_id, rating, result="Cat.jpg", second=0, score=1.0, term="cat", language="en"
) -> dict:
    return {
        "vote_id": next(_id_counter),
        "rater_id": rater_id,
        "term": term,
        "language": language,
        "result": result,
        "score": score,
        "rating": rating,
        "voted_at": at(second),
    }


def rated(row_id, term, result, rating, language="en", entity_id=None) -> dict:
    return {
        "id": row_id,
        "searchTerm": term,
        "searchTermExactMatchWikidataId": entity_id,
        "language": language,
        "result": result,
        "rating": rating,
    }


def page(
    page_id, title, redirect_to=None, deleted=False, features=None, unsafe=None
) -> dict:
    return {
        "page_id": page_id,
        "title": title,
        "mime": "image/jpeg",
        "redirect_to": redirect_to,
        "deleted": deleted,
        "features": features,
        "unsafe": unsafe,
    }


def records(*texts: str, file_name: str = "a.csv") -> list[dict]:
    return [
        {"record_id": next(_id_counter), "file_name": file_name, "csv_text": text}
        for text in texts
    ]


def write_file(directory: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a new Parquet file in `directory` using the input table's schema."""
    directory.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        directory / f"{next(_id_counter):08d}.parquet",
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    """Write each table to `data_dir`, distributing its rows round-robin across `files` Parquet files."""
    for table, rows in tables.items():
        for index in range(files):
            write_file(data_dir / f"{table}.parquet", table, rows[index::files])
    return str(data_dir)
