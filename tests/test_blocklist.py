import pytest

from qrelmill.operators.blocklist import drop_blocklisted, match_blocklist
from tests.comparing import to_sorted_rows

TERMS = ["cold day", "old", "old", "OLD", "abc", "a.c", "", None, "gizmo old 🦋", "ol"]


@pytest.fixture
def terms(spark):
    return spark.createDataFrame(list(enumerate(TERMS)), "n int, term string")


@pytest.mark.parametrize("max_inline", [1000, 0], ids=["inline", "joined"])
@pytest.mark.parametrize(
    "words", [["old", "gizmo", "a.c", "cold", "🦋"], ["", "x", "?"], []]
)
def test_words_match_as_literal_substrings(
    spark, as_if_large, terms, words, max_inline
):
    blocklist_df = spark.createDataFrame([(word,) for word in words], "word string")
    expected = [
        (n, term, sorted(w for w in words if term is not None and w in term))
        for n, term in enumerate(TERMS)
    ]
    assert (
        to_sorted_rows(match_blocklist(terms, blocklist_df, max_inline=max_inline))
        == expected
    )


def test_drop_blocklisted_preserves_null_terms_and_input_columns(terms):
    assert [
        term for _, term in to_sorted_rows(drop_blocklisted(terms, {"old", "a.c"}))
    ] == ["OLD", "abc", "", None, "ol"]


def test_drop_blocklisted_rejects_bare_string(terms):
    with pytest.raises(TypeError):
        drop_blocklisted(terms, "old")
