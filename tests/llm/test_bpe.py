import hashlib
import json
import os
import struct
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from qrelmill.llm.bpe import (
    CachingTokenizer,
    merge_encoded_leaves,
    decode,
    encode,
    split_into_leaves,
    token_digests,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    read_rows,
    add_conflicting_columns,
    write_table,
)

TOKENIZER_PATHS = {
    name: Path(os.environ["TOKENIZER_DIR"], f"{name}.json")
    for name in ("word_bpe_49k", "byte_bpe_50k")
}
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(str(path)) for name, path in TOKENIZER_PATHS.items()
}
ENCODERS = {
    name: CachingTokenizer(path.read_text(encoding="utf-8")).encode
    for name, path in TOKENIZER_PATHS.items()
}

# Fragments most likely to be mistokenized at a chunk boundary, repeated into runs longer than the initial window.
TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "'",
    "'ll",
    "s",
    "a",
    "ab",
    "the",
    "İ",
    "7",
    ".",
    "🦋",
    "漢",
    "\u0301",
    "\u0323",
]
TEXT_FRAGMENTS += ["\u1100", "\u1161", "<|endoftext|>", "<|start", "oftext|>"]
REPEATED_FRAGMENT_STRATEGY = st.builds(
    str.__mul__,
    st.sampled_from(TEXT_FRAGMENTS),
    st.sampled_from([1, 1, 1, 2, 3, 70, 300]),
)


def encode_with_reference(text, name="word_bpe_49k"):
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


def encode_with_tree_merge(encoder, text, leaf_chars):
    return merge_encoded_leaves(
        encoder, [(leaf, encoder(leaf)) for leaf in split_into_leaves(text, leaf_chars)]
    )[1].tolist()


@pytest.mark.parametrize("name", TOKENIZER_PATHS)
@settings(max_examples=250, deadline=None, database=None, derandomize=True)
@given(
    st.lists(REPEATED_FRAGMENT_STRATEGY, max_size=40).map("".join),
    st.sampled_from([7, 100, 500]),
)
def test_tree_merge_matches_full_text_encoding(name, text, leaf_chars):
    assert encode_with_tree_merge(
        ENCODERS[name], text, leaf_chars
    ) == encode_with_reference(text, name)


@pytest.mark.parametrize("spaces", [True, False])
def test_merge_reencodes_only_a_small_window(spaces):
    text = generate_text(Random(0), 4000).replace(" ", " " * spaces)
    chunk_lengths = []

    def spy_encoder(chunk):
        chunk_lengths.append(len(chunk))
        return ENCODERS["word_bpe_49k"](chunk)

    assert encode_with_tree_merge(
        spy_encoder, text, len(text) // 2 + 1
    ) == encode_with_reference(text)
    assert sum(chunk_lengths) < len(text) + 1000


def test_tokenizer_without_chunking_support_encodes_full_text_without_truncation():
    config = json.loads(TOKENIZER_PATHS["byte_bpe_50k"].read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = (
        Tokenizer.from_str(json.dumps(config))
        .encode("one\ntwo\nthree", add_special_tokens=False)
        .ids
    )
    config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    assert (
        CachingTokenizer(json.dumps(config)).encode("one\ntwo\nthree").tolist()
        == expected
    )


def test_digests_match_reference_tokenizer(spark, sample_dir, tmp_path):
    texts = [row[1] for row in read_rows(sample_dir, "documents")] + EDGE_CASE_TEXTS
    texts += [generate_text(Random(1), 60_000), "x" * 150_000]

    def build_expected_row(doc_id, text):
        ids = encode_with_reference(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = REFERENCE_TOKENIZERS["word_bpe_49k"].decode(ids, False)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    digests_df = token_digests(
        spark, write_table(tmp_path, "documents", list(enumerate(texts)))
    )
    assert digests_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_same_rows(digests_df, [build_expected_row(*row) for row in enumerate(texts)])


def test_byte_level_round_trip_handles_edge_cases_duplicates_and_conflicting_columns(
    spark, as_if_large
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, generate_text(Random(2), 500))] * 9]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "documents", rows),
        "tree row place ids token_ids decoded_text",
    )
    tokenizer_path = str(TOKENIZER_PATHS["byte_bpe_50k"])
    result_df = decode(encode(docs_df, tokenizer_path, leaf_chars=20), tokenizer_path)
    assert_same_rows(
        result_df.select("doc_id", "decoded_text", "tree"),
        [(n, text or "", "tree") for n, text in rows],
    )
    assert all(
        row.token_ids == encode_with_reference(row.text, "byte_bpe_50k")
        for row in result_df.collect()
    )


def test_decode_skips_null_and_unknown_token_ids(spark):
    rows = [(0, None), (1, []), (2, [None, -1, 10**6, *encode_with_reference("cat")])]
    decoded_df = decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>")
    ).select("n", "decoded_text")
    assert_same_rows(decoded_df, [(0, ""), (1, ""), (2, "cat</w>")])


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark, []))).collect() == []
