"""Test BPE encoding, decoding and token counts against the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    read_corpus_rows,
    with_conflicting_columns,
)
from tickpane.llm import bpe, queries
from tickpane.llm.batches import split_by_bytes
from tickpane.llm.bpe_vocabulary import BpeVocabulary
from tickpane.llm.ragged import RaggedArray
from tickpane.llm.token_counts import count_tokens
from tickpane.llm.transducer import Transducer, compile_transducer


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary() -> BpeVocabulary:
    return BpeVocabulary(queries.get_default_tokenizer_path())


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def build_transducer(lexicon: dict) -> Transducer:
    return Transducer(np.frombuffer(compile_transducer(lexicon), "<i8"))


def test_token_ids_decoded_text_and_counts_match_reference(spark, odd_corpus, library):
    docs = read_corpus_rows(odd_corpus)
    round_trip_rows = collect_sorted_by_id(queries.bpe_round_trip(spark, odd_corpus))
    count_rows = collect_sorted_by_id(queries.token_counts(spark, odd_corpus))
    expected_ids = encode_with_reference(library, [doc["text"] for doc in docs])
    for doc, ids, round_trip_row, count_row in zip(
        docs, expected_ids, round_trip_rows, count_rows, strict=True
    ):
        assert round_trip_row == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }
        n_bytes = len((doc["text"] or "").encode())
        assert tuple(count_row.values()) == (
            doc["doc_id"],
            n_bytes,
            len(ids),
            len(ids) > 2048,
        )
        assert list(count_row) == ["doc_id", "n_bytes", "n_tokens", "over_limit"]


def test_unicode_splitting_and_merging_match_reference(library, vocabulary):
    characters = map(chr, [*range(0x3100), *range(0xE000, 0x20000, 13)])
    texts = [f"A{char}b {char}{char}'s 1{char}! {char}" for char in characters]
    text_chunks, chunk_words, words = vocabulary.splitter.split(pa.array(texts))
    ids = text_chunks.expand(chunk_words.expand(vocabulary.merges.apply(words)))
    assert ids.to_lists().to_pylist() == encode_with_reference(library, texts)


def test_encoding_with_lexicon_from_another_corpus_matches_reference(
    spark, tmp_path, library, vocabulary
):
    lexicon = bpe.build_lexicon(
        make_documents_df(spark, ["one one two two lines lines"]),
        vocabulary,
        str(tmp_path),
    )
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, EDGE_CASE_TEXTS, [*range(len(EDGE_CASE_TEXTS) - 1), None]
        ),
        "ids",
        "word",
    )
    rows = collect_sorted_by_id(bpe.encode(docs_df, vocabulary, lexicon))
    assert [row["ids"] for row in rows] == encode_with_reference(
        library, EDGE_CASE_TEXTS
    )
    assert {row["word"] for row in rows} == {"mine"}


def test_counts_words_across_documents(spark, vocabulary):
    counts_df = bpe.count_words(
        make_documents_df(spark, ["A a, b", None, "a,a"]), vocabulary
    )
    assert {bytes(word): count for word, count in counts_df.collect()} == {
        b"a": 4,
        b",": 2,
        b"b": 1,
    }


def test_decode_skips_invalid_token_ids(spark, library, vocabulary):
    ids_df = spark.createDataFrame(
        [(0, [320, None, -5, 10**6, 49407]), (1, None), (2, [])],
        "doc_id int, ids array<int>",
    )
    decoded = [
        row["decoded"]
        for row in collect_sorted_by_id(
            bpe.decode(with_conflicting_columns(ids_df, "decoded"), vocabulary)
        )
    ]
    assert decoded == [library.decode([320, 49407], skip_special_tokens=False), "", ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        BpeVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


WORDS = st.text("ab\x00ÿ", max_size=5).map(str.encode)


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=4)), st.lists(WORDS))
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    in_lexicon, ids = build_transducer(lexicon).look_up(
        RaggedArray.of_bytes(pa.array(words, pa.binary()))
    )
    assert in_lexicon.tolist() == [word in lexicon for word in words]
    assert ids.to_lists().to_pylist() == [lexicon.get(word, []) for word in words]


def test_transducer_shares_suffix_states():
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    lexicon = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    assert (
        build_transducer(lexicon).n_states
        == build_transducer({b"aing": (1, 8), b"aed": (1, 9)}).n_states
        == 7
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_byte_level_and_sentencepiece_token_counts_match_reference(spark, corpus, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [
        *EDGE_CASE_TEXTS,
        " a  b \n c▁ ▁d    e <s> ",
        *(doc["text"] for doc in read_corpus_rows(corpus)[:100]),
    ]
    if file.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(
            [text or "" for text in texts]
        )
    else:
        expected = encode_with_reference(Tokenizer.from_file(path), texts)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 1), None]), "N_TOKENS"
    )
    assert [
        row["n_tokens"]
        for row in collect_sorted_by_id(count_tokens(docs_df, path, batch_bytes=20_000))
    ] == list(map(len, expected))


@given(st.lists(st.one_of(st.none(), st.binary(max_size=30))), st.integers(1, 50))
def test_batches_preserve_values_and_respect_byte_limit(values, limit):
    batches = [
        batch.to_pylist()
        for batch in split_by_bytes(pa.array(values, pa.binary()), limit)
    ]
    assert [value for batch in batches for value in batch] == values
    assert all(
        sum(len(value or b"") for value in batch[:-1]) <= limit for batch in batches
    )
