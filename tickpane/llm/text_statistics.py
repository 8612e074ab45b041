"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickpane.llm.batches import MEGABYTE, with_batch_columns, text_or_empty
from tickpane.llm.ragged import RaggedArray, WordBatch, factorize, is_non_whitespace

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_LENGTH = 3

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that are one of SYMBOLS",
    "n_punctuation": "ASCII characters that are neither letters, digits nor white space",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose cased letters are all capitals",
    "n_short_words": "words of at most SHORT_WORD letters and nothing else, as function words are",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words inside a window of REPEAT_WINDOW words that the text has more than once",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add an exact count column for each entry in ``STATISTICS``. All counts are 0 for null or blank text."""

    def compute_stats(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in map(RaggedArray.of_bytes, batches):
            words = WordBatch.split(texts, is_non_whitespace(texts.values))
            counts = (
                _compute_word_stats(words)
                | _compute_repetition_stats(words)
                | _compute_line_stats(texts)
            )
            yield [counts[name] for name in STATISTICS]

    return with_batch_columns(
        docs,
        text_or_empty(),
        ", ".join(f"{name} bigint" for name in STATISTICS),
        compute_stats,
        2 * MEGABYTE,
    )


def _compute_word_stats(words: WordBatch) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    word_strings = vocabulary.to_binary().cast(pa.large_string())

    def count_chars(characters: str) -> np.ndarray:
        return vocabulary.holding(
            np.isin(np.arange(256), list(characters.encode()))[vocabulary.values]
        ).reduce()

    per_word = {
        "word_chars": pc.utf8_length(word_strings),
        "n_symbols": count_chars(SYMBOLS),
        "n_punctuation": count_chars(string.punctuation),
        "n_letter_words": pc.match_substring_regex(word_strings, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(word_strings),
        "n_short_words": pc.and_(
            pc.utf8_is_alpha(word_strings),
            pc.less_equal(pc.utf8_length(word_strings), SHORT_WORD_LENGTH),
        ),
    }
    totals = {
        name: words.in_texts(np.asarray(values)).reduce()
        for name, values in per_word.items()
    }
    return totals | {"n_words": words.ids.lengths()}


def _compute_repetition_stats(words: WordBatch) -> dict[str, np.ndarray]:
    word_ids = words.ids.values
    text_ids = words.ids.owners()
    vocab_size = len(words.vocabulary)
    text_word_ids = factorize(text_ids * vocab_size + word_ids)

    starts = np.flatnonzero(
        text_ids[: 1 - REPEAT_WINDOW] == text_ids[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = text_word_ids[starts]
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids * vocab_size + word_ids[starts + offset])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return {
        "n_distinct_words": _count_distinct_per_row(words.ids.holding(text_word_ids)),
        "n_top_word": words.ids.holding(
            np.bincount(text_word_ids)[text_word_ids]
        ).reduce(np.maximum),
        "n_repeat_words": words.ids.holding(in_repeated_ngram).reduce(),
    }


def _compute_line_stats(texts: RaggedArray) -> dict[str, np.ndarray]:
    lines = WordBatch.split(texts, texts.values != ord("\n"))
    has_word = lines.in_texts(
        lines.vocabulary.holding(is_non_whitespace(lines.vocabulary.values)).reduce(
            np.logical_or
        )
    )
    text_line_ids = factorize(
        (lines.ids.owners() * len(lines.vocabulary) + lines.ids.values)[has_word.values]
    )
    n_lines = has_word.reduce()
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct_per_row(RaggedArray.of_lengths(text_line_ids, n_lines)),
    }


def _count_distinct_per_row(ids: RaggedArray) -> np.ndarray:
    """Count the distinct values in each row. Values must be dense ids that are not shared between rows."""
    id_to_row = np.zeros(ids.values.max(initial=-1) + 1, np.int64)
    id_to_row[ids.values] = ids.owners()
    return np.bincount(id_to_row, minlength=len(ids))
