"""Generators for small random tables with many ties, nulls, duplicates and malformed strings.

All data is synthetic, and the malformed bodies and records are intentional.
"""

import json
from random import Random

from tests.building import (
    SECONDS_PER_DAY,
    make_response_body,
    claim,
    entity,
    hit,
    page,
    rated,
    records,
    request,
    response,
    vote,
)

TERMS = [
    "cat",
    "cot",
    "cart",
    "at",
    "act",
    "c",
    "",
    "007",
    "nan",
    "a.c",
    "abc",
    "big cat",
    "c🦋t",
    'a,"b"\n\\c',
    "é",
]
LANGUAGES = ["en", "en", "en", "de", "", "EN", "en,de", "nan"]
TITLES = [f"File {n}.jpg" for n in range(14)] + [
    "file 1.JPG",
    'Say "hi".png',
    " padded ",
    "a\r\nb",
    "",
]
SITES = [
    "enwiki",
    "enwikiquote",
    "dewiki",
    "ENwiki",
    "commonswiki",
    "wikilab",
    "other",
    None,
]
SNAPSHOTS = ["2021-12-06", "2021-12-13", "2021-12-20"]

MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "{}",
    "[1]",
    "null",
    '{"__main__": null}',
    '{"__main__": [1]}',
    make_response_body(None),
    make_response_body({}),
    make_response_body([hit("File 1.jpg", 1)])[:-1],
    f"[{make_response_body([])}]",
]

EDGE_CASE_RECORDS = [
    "search_id,term,language,result,score",
    '"search_id",term,language,result,score',
    "",
    ",,,,",
    "1,,,,",
    '"2","","","",""',
    "1,cat,en",
    "1,cat,en,File 1.jpg,1.5,",
    '1,c"at,en,File 1.jpg,1',
    '1,"cat"s,en,File 1.jpg,1',
    '1,cat,en,"File 1.jpg,1',
    "1,ca\nt,en,File 1.jpg,1",
    "1,cat,en,File 1.jpg,1\n",
    "2147483647,cat,en,File 1.jpg,.5",
    "2147483648,cat,en,File 1.jpg,1",
    "-3,null,NULL,NaN,-1.E+2",
    "+007, cat ,en,\\,1e3",
    " 1,cat,en,File 1.jpg,1",
    "1.0,cat,en,File 1.jpg,1",
    "1,cat,en,File 1.jpg,nan",
    "1,cat,en,File 1.jpg,1d",
    '10,"""","""""","🦋,🦋",0',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, with rows in random order."""
    rng = Random(seed)
    tables = {
        "search_log": _add_duplicates(rng, [_random_request(rng) for _ in range(900)]),
        "search_responses": [_random_response(rng) for _ in range(400)],
        "entities": _add_duplicates(rng, _random_entities(rng)),
        "candidate_records": _random_records(rng),
        "rater_votes": _add_duplicates(rng, [_random_vote(rng) for _ in range(700)]),
        "rated_results": [_random_rated_result(rng, 3 * n - 20) for n in range(300)],
        "media_files": _random_pages(rng),
        "blocked_words": [
            {"word": word} for word in ("a.c", "art", "car", "big", "é", "unused")
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _pick_usual_or_rare(rng: Random, usual, *rare):
    return rng.choice(rare) if rng.random() < 0.06 else usual


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20


def _term(rng: Random) -> str:
    return rng.choices(TERMS, weights=[7, 2, 2] + [1] * (len(TERMS) - 3))[0]


def _typed(rng: Random) -> str:
    term = _term(rng)
    return rng.choice(
        [term, term, term.upper(), f"\t{term}\N{IDEOGRAPHIC SPACE}", f"{term} "]
    )


def _random_request(rng: Random) -> dict:
    week = rng.choice([0, 1, 1, 3])
    offset_seconds = (
        week * 7 * SECONDS_PER_DAY
        + rng.choice([-1, 0, 1, 2, 3]) * 1800
        + rng.choice([0, 0.5, 59, 60, 300, 360.5])
    )
    row = request(
        term=_pick_usual_or_rare(
            rng, _typed(rng), None, "big  cat", "ｃat", "e\N{COMBINING ACUTE ACCENT}"
        ),
        lang=_pick_usual_or_rare(rng, rng.choice(LANGUAGES), None),
        ip=rng.choice(
            [
                "192.0.2.1",
                _pick_usual_or_rare(rng, f"192.0.2.{rng.randrange(40)}", None, ""),
            ]
        ),
        second=offset_seconds,
        delay=rng.choice(
            [0, 0, 0, 0, -SECONDS_PER_DAY, 3600, 3600.001, 2 * SECONDS_PER_DAY]
        ),
        hits=_pick_usual_or_rare(
            rng, rng.choices([*TITLES, None], k=rng.choice([0, 3, 15])), None
        ),
        title=_pick_usual_or_rare(rng, "Special:MediaSearch/x", None, "special:search"),
        referer=_pick_usual_or_rare(rng, "/index.php?x", None, "indexXphp"),
        database=_pick_usual_or_rare(rng, "commonswiki", None, "enwiki"),
        source=_pick_usual_or_rare(rng, "web", None, "api"),
        geocoded_data=rng.choice(
            [None, {}, {"country": None}, {"country": "XA"}, {"country": "unknown"}]
        ),
    )
    return {
        **row,
        **_pick_usual_or_rare(
            rng, {}, {"params": None}, {"http": None}, {"hits": [None]}
        ),
    }


def _random_response(rng: Random) -> dict:
    hits = [
        _pick_usual_or_rare(
            rng,
            hit(rng.choice(TITLES), rng.choice([0, 1, 2.5, -3e-2])),
            None,
            {},
            7,
            hit("Odd.jpg", None),
        )
        for _ in range(rng.choice([0, 1, 5, 12, 13, 55]))
    ]
    return response(
        _term(rng),
        rng.choice(LANGUAGES),
        second=rng.choice([0, 0.75, 1.5, 3600]),
        synonyms=rng.random() < 0.6,
        status=rng.choice([200] * 20 + [None, 304, 399, 400, 599, 600]),
        body=(
            rng.choice(MALFORMED_BODIES)
            if rng.random() < 0.15
            else make_response_body(hits)
        ),
    )


def _random_claim(rng: Random) -> dict | None:
    rank = rng.choice(
        ["preferred", "preferred", "deprecated", "normal", "Preferred", None]
    )
    if rng.random() < 0.5:
        title = rng.choice(TITLES)
        generated_claim = claim(
            _pick_usual_or_rare(
                rng, f'"{title}"', None, title, '"', f'"{"🦋" * 255}"', "x" * 256
            ),
            rank,
        )
    else:
        target = _pick_usual_or_rare(
            rng,
            json.dumps({"id": f"Q{rng.randrange(70)}"}),
            None,
            '{"id": 7}',
            '{"id": null}',
            "Q1",
        )
        generated_claim = claim(target, rank, rng.choice(["P31", "P279"]))
    return _pick_usual_or_rare(
        rng, generated_claim, None, {"mainSnak": None, "rank": rank}
    )


def _link(rng: Random) -> tuple | None:
    title = rng.choice(
        [_typed(rng), f"Name {rng.randrange(150)}", f"Name {rng.randrange(150)}"]
    )
    return _pick_usual_or_rare(
        rng, (rng.choice(SITES), _pick_usual_or_rare(rng, title, None, "y" * 256)), None
    )


def _random_entities(rng: Random) -> list[dict]:
    versions = [
        entity(
            f"Q{n}",
            _pick_usual_or_rare(
                rng, [_random_claim(rng) for _ in range(rng.randrange(8))], None
            ),
            _pick_usual_or_rare(
                rng, [_link(rng) for _ in range(rng.randrange(6))], None
            ),
            snapshot,
            _pick_usual_or_rare(rng, "item", "property"),
        )
        for n in range(60)
        for snapshot in SNAPSHOTS
        if rng.random() < 0.85
    ]
    unchanged = [
        entity("Q99", [claim('"File 1.jpg"')], snapshot=snapshot)
        for snapshot in SNAPSHOTS
    ]
    return [
        *versions,
        *unchanged,
        entity("P1", snapshot="2021-12-15 a/b=c", typ="property"),
    ]


def _random_records(rng: Random) -> list[dict]:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    def make_record() -> str:
        text_fields = (_term(rng), rng.choice(LANGUAGES), rng.choice(TITLES))
        return ",".join(
            [
                str(rng.randrange(1, 12)),
                *map(quote_field, text_fields),
                str(rng.random()),
            ]
        )

    return [
        *records(
            *EDGE_CASE_RECORDS, *(make_record() for _ in range(80)), file_name="b.csv"
        ),
        *records(*(make_record() for _ in range(40)), file_name="B.csv"),
        *records("not a candidate", file_name="a.csv"),
    ]


def _random_vote(rng: Random) -> dict:
    return vote(
        rater_id=rng.choice([1, 1, 1, 2, 3, 4, 5, -6]),
        rating=rng.choice([1, 1, 1, -1, -1, -1, 0, 9, None]),
        result=_pick_usual_or_rare(rng, rng.choice(TITLES[:8]), None),
        second=rng.choice(
            [
                0,
                1,
                7 * SECONDS_PER_DAY - 1,
                7 * SECONDS_PER_DAY,
                8 * SECONDS_PER_DAY,
                9 * SECONDS_PER_DAY,
            ]
        ),
        score=_pick_usual_or_rare(
            rng, float(rng.randrange(20)), None, float("nan"), float("inf")
        ),
        term=_pick_usual_or_rare(rng, _term(rng), None),
        language=_pick_usual_or_rare(rng, rng.choice(LANGUAGES[:4]), None),
    )


def _random_rated_result(rng: Random, row_id: int) -> dict:
    return rated(
        row_id,
        _pick_usual_or_rare(rng, _typed(rng), None),
        _pick_usual_or_rare(
            rng, rng.choice([*TITLES, f"Old {rng.randrange(20)}.jpg"]), None
        ),
        rng.choice([1, 1, -1, -1, 0, None]),
        _pick_usual_or_rare(rng, rng.choice(LANGUAGES), None),
        rng.choice([None, "Q99"]),
    )


def _random_pages(rng: Random) -> list[dict]:
    def make_features() -> list | None:
        vector = [rng.gauss(0, 1) for _ in range(8)]
        return rng.choice(
            [vector] * 8
            + [None, [], vector[:5], [None, *vector[1:]], [float("nan"), *vector[1:]]]
        )

    redirects = {0: 1, 1: 2, 2: 0, 3: 3, 4: 0, 5: 999, 6: 5, 7: 100}
    base_pages = [
        page(
            n,
            title,
            redirects.get(n),
            rng.random() < 0.3,
            make_features(),
            rng.choice([True, False, None]),
        )
        for n, title in enumerate(TITLES[:-2])
    ]
    redirect_chain = [
        page(100 + n, f"Old {n}.jpg", 101 + n if n < 19 else 8, n == 4, make_features())
        for n in range(20)
    ]
    return base_pages + redirect_chain
