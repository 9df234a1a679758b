import json

import pytest

from qrelmill.operators.responses import (
    count_hits,
    filter_responses,
    flatten_hits,
    parse_responses,
    get_valid_responses,
)
from tests.building import make_response_body, hit, make_numbered_hits, response

VALID_BODY = make_response_body([hit("A", 1)])


def test_outcomes_are_classified_in_priority_order(frame):
    # The malformed bodies are synthetic test data.
    cases = [
        (None, VALID_BODY, "http_error", 0),
        (400, VALID_BODY, "http_error", 0),
        (599, "<html>", "http_error", 0),
        (200, None, "non_json", 0),
        (200, " ", "non_json", 0),
        (200, VALID_BODY[:-1], "non_json", 0),
        (200, VALID_BODY.replace('"', "'"), "non_json", 0),
        (200, "null", "missing_keys", 0),
        (200, '"text"', "missing_keys", 0),
        (200, f"[{VALID_BODY}]", "missing_keys", 0),
        (200, VALID_BODY.replace("result", "Result"), "missing_keys", 0),
        (200, make_response_body("[]"), "missing_keys", 0),
        (200, make_response_body({"0": 1}), "missing_keys", 0),
        (200, make_response_body([]), "no_results", 0),
        (304, VALID_BODY, "ok", 1),
        (
            600,
            json.dumps({"_unparsed": "x", **json.loads(VALID_BODY)}, indent=2),
            "ok",
            1,
        ),
        (200, make_response_body([1, None, []]), "ok", 3),
        (200, make_response_body(make_numbered_hits(64)), "ok", 64),
    ]
    responses = frame(
        "search_responses",
        [response(status=status, body=body) for status, body, _, _ in cases],
    )
    classified = count_hits(
        filter_responses(parse_responses(responses), keep_rejected=True)
    )
    expected = [(outcome, n_hits, min(n_hits, 12)) for _, _, outcome, n_hits in cases]
    assert classified.select("outcome", "n_results", "n_sampled").collect() == expected


def test_malformed_hit_does_not_affect_other_hits(frame):
    hits = [
        hit('é"\\🦋', 1),
        {"_score": 2},
        {"_source": {"title": "B"}},
        hit("C", "high"),
        7,
        None,
        hit("D", 1e-3),
    ]
    flattened = flatten_hits(
        get_valid_responses(frame("search_responses", [response(hits=hits)]))
    )
    assert flattened.select("pos", "result", "score").collect() == [
        (0, 'é"\\🦋', 1.0),
        (1, None, 2.0),
        (2, "B", None),
        (3, "C", None),
        (4, None, None),
        (5, None, None),
        (6, "D", 0.001),
    ]


def reference_outcome(body):
    try:
        parsed = (
            json.loads(body)
            if body[:1].isdigit()
            else json.JSONDecoder().raw_decode(body.lstrip())[0]
        )
    except ValueError:
        return "non_json", 0
    try:
        hits = parsed["__main__"]["result"]["hits"]["hits"]
    except (KeyError, TypeError):
        return "missing_keys", 0
    return (
        ("ok" if hits else "no_results", len(hits))
        if isinstance(hits, list)
        else ("missing_keys", 0)
    )


@pytest.mark.parametrize("fields", [(), ("title",), ("title", "score")])
def test_truncated_and_corrupted_body_outcomes_match_python_reference(frame, fields):
    # Every body here is corrupted on purpose. Both parsers ignore text after a closed object, array or string.
    valid_body = make_response_body(
        [{**hit('é"', -1.5e3), "more": [True, {}]}, hit(None, 0)]
    )
    bodies = [valid_body[:i] for i in range(len(valid_body))]
    bodies += [
        valid_body[:i] + char + valid_body[i + 1 :]
        for i in range(len(valid_body))
        for char in ["", *'{}[]",:\\0x\n']
    ]
    responses = frame("search_responses", [response(body=body) for body in bodies])
    classified = count_hits(
        filter_responses(parse_responses(responses, fields), keep_rejected=True)
    )
    outcomes = classified.select("outcome", "n_results").collect()
    assert [
        (body, actual)
        for body, actual in zip(bodies, outcomes)
        if actual != reference_outcome(body)
    ] == []
