"""Detect benchmark passages in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding span of words.
Identical spans have the same fingerprint, so joining on fingerprints finds every shared window, even though a
document has only about one fingerprint per four words. Each match is expanded to the surrounding candidate
windows, which are then verified by exact comparison.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window* is
``window_length`` consecutive words of a benchmark item, or all words of a shorter item.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.llm.joins import BROADCAST_BYTES, broadcast_or_salted_join
from tickpane.sources.scratch import materialise

# Match anything except non-alphanumeric ASCII. Java matches an explicit character list much faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_ROW_BYTES = 64
# Spark strings are limited to 2 GB, so any word position fits in this many bits.
_POSITION_BITS = 30


@dataclass(frozen=True)
class _Winnowing:
    """Winnowing scheme for windows of ``shortest`` to ``longest`` words: one fingerprint per ``shortest``-word span."""

    shortest: int
    longest: int

    @property
    def gram_length(self) -> int:
        return (self.shortest + 1) // 2

    @property
    def grams_per_stretch(self) -> int:
        return self.shortest - self.gram_length + 1

    def ballots(self, words: Column) -> Column:
        """Hash each k-gram and pack its position into the low bits, so the minimum hash also gives its position."""

        def compute_packed_hash(start: Column) -> Column:
            gram_hash = F.xxhash64(
                *_get_consecutive_items(words, start, self.gram_length)
            )
            return F.shiftleft(gram_hash, _POSITION_BITS).bitwiseOR(start.cast("long"))

        return F.transform(_starts(words, self.gram_length), compute_packed_hash)

    def winners(self, packed_hashes: Column) -> Column:
        """Return the minimum packed hash of each sliding span, deduplicated."""
        width = self.grams_per_stretch
        if width == 1:
            return packed_hashes
        return F.array_distinct(
            F.transform(
                _starts(packed_hashes, width),
                lambda start: F.least(
                    *_get_consecutive_items(packed_hashes, start, width)
                ),
            )
        )


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_length: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, hit_spans, item_ids, contaminated`` for every row of ``docs_df``.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. ``hit_spans`` holds the ``[start, end)`` word
    offsets of matched windows, ``n_hit`` counts the words they cover, and ``item_ids`` lists the matched items as
    sorted strings. A document is contaminated if it has a match and at least ``min_percent`` of its words are covered.

    Null text has no words. Each row is evaluated on its own text, even if its id is null or duplicated. Items that
    share an id count once; items with a null id still match but are not listed. Benchmark tables are broadcast up to
    ``broadcast_bytes``. Larger ones use a salted join, which gives the same result.
    """
    word_counts_df = docs_df.select(
        "doc_id",
        _document_key().alias("doc"),
        F.regexp_count(_text_or_empty(), F.lit(WORD_PATTERN)).alias("n_words"),
    )
    hits_df = _find_hits(docs_df, benchmark_df, window_length, broadcast_bytes).drop(
        "n_words"
    )
    report_df = word_counts_df.join(hits_df, "doc", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return report_df.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_length: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs_df`` that :func:`detect_contamination` flags as contaminated."""
    hits_df = _find_hits(docs_df, benchmark_df, window_length, BROADCAST_BYTES)
    contaminated_df = materialise(
        hits_df.filter(_is_contaminated(min_percent)).select("doc"), "contaminated"
    )
    if contaminated_df.count() * _ROW_BYTES <= BROADCAST_BYTES:
        contaminated_df = F.broadcast(contaminated_df)
    return docs_df.join(
        contaminated_df, _document_key() == contaminated_df["doc"], "anti"
    )


def _find_hits(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_length: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return one row for each document that contains a benchmark window."""
    windows_df = materialise(
        _build_benchmark_windows(benchmark_df, window_length), "benchmark-windows"
    )
    bytes_by_length = dict(
        windows_df.groupBy("length")
        .agg(F.sum(F.octet_length("window") + _ROW_BYTES))
        .collect()
    )
    index_df = windows_df.groupBy("fingerprint").agg(
        F.collect_set(F.struct("lead", "length")).alias("placements")
    )
    index_df = materialise(index_df, "benchmark-fingerprints")

    schemes = _build_winnowing_schemes(window_length)
    required_schemes = [
        scheme
        for scheme in schemes
        if any(
            scheme.shortest <= length <= scheme.longest for length in bytes_by_length
        )
    ]
    fingerprints_df = _fingerprint_documents(
        docs_df, required_schemes or schemes[:1], full=schemes[0]
    )
    doc_key = F.col("doc")
    matches_df = broadcast_or_salted_join(
        fingerprints_df,
        index_df,
        "fingerprint",
        2 * _ROW_BYTES * index_df.count(),
        doc_key,
        broadcast_bytes,
    )
    items_df = windows_df.select("window", "item_id")
    verified_df = broadcast_or_salted_join(
        _expand_candidate_windows(matches_df),
        items_df,
        "window",
        sum(bytes_by_length.values()),
        doc_key,
        broadcast_bytes,
    )

    hits_df = verified_df.groupBy("doc", "n_words").agg(
        F.sort_array(F.collect_set("span")).alias("hit_spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return hits_df.withColumn("n_hit", _count_covered_words(F.col("hit_spans")))


def _build_winnowing_schemes(window_length: int) -> list[_Winnowing]:
    """Build one scheme for full windows, plus progressively denser ones that guarantee detection of shorter items."""
    schemes = [_Winnowing(window_length, window_length)]
    while (min_length := schemes[-1].shortest) > 1:
        schemes.append(_Winnowing(min_length // 2, min_length - 1))
    return schemes


def _build_benchmark_windows(benchmark_df: DataFrame, window_length: int) -> DataFrame:
    """Return each item's windows and their fingerprints. ``lead`` is the k-gram's word offset within the window."""
    words = F.col("words")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), _words().alias("words")
    )
    length = F.greatest(F.lit(1), F.least(F.size(words), F.lit(window_length)))
    item_windows = F.transform(
        _starts(words, length),
        lambda start: F.array_compact(
            F.array(*_get_consecutive_items(words, start, window_length))
        ),
    )
    windows_df = items_df.select("item_id", F.explode(item_windows).alias("words"))
    prefix_hashes = [
        F.when(
            F.size(words) >= scheme.shortest,
            scheme.ballots(F.slice(words, 1, scheme.shortest)),
        )
        for scheme in _build_winnowing_schemes(window_length)
    ]
    fingerprints_df = windows_df.withColumn(
        "least", F.array_min(F.coalesce(*prefix_hashes))
    ).select(
        "item_id",
        F.array_join(words, " ").alias("window"),
        F.size(words).alias("length"),
        _unpack_hash(F.col("least")).alias("fingerprint"),
        _unpack_position(F.col("least")).alias("lead"),
    )
    return fingerprints_df.distinct()


def _fingerprint_documents(
    docs_df: DataFrame, schemes: list[_Winnowing], full: _Winnowing
) -> DataFrame:
    """Return each fingerprint with its position and ``context``, the words a ``full`` window around it could cover."""
    schemes_by_column = {f"ballots_{scheme.shortest}": scheme for scheme in schemes}
    tokenized_df = docs_df.select(_document_key().alias("doc"), _words().alias("words"))
    hashed_df = tokenized_df.withColumns(
        {
            name: scheme.ballots(F.col("words"))
            for name, scheme in schemes_by_column.items()
        }
    )
    min_hashes = F.concat(
        *(scheme.winners(F.col(name)) for name, scheme in schemes_by_column.items())
    )
    # Use explode_outer: with explode, Spark adds a filter on the array size that computes the array a second time.
    fingerprints_df = hashed_df.withColumn("winners", min_hashes).select(
        "doc", "words", F.explode_outer("winners").alias("ballot")
    )
    position = _unpack_position(F.col("ballot"))
    context_start = F.greatest(F.lit(0), position - (full.grams_per_stretch - 1))
    return fingerprints_df.select(
        "doc",
        F.size("words").alias("n_words"),
        _unpack_hash(F.col("ballot")).alias("fingerprint"),
        position.alias("position"),
        context_start.alias("context_start"),
        F.array_join(
            F.slice(
                "words", context_start + 1, full.grams_per_stretch - 1 + full.longest
            ),
            " ",
        ).alias("context"),
    )


def _expand_candidate_windows(matches_df: DataFrame) -> DataFrame:
    """Extract a candidate window from the document for each offset of a matched k-gram in a benchmark window."""
    start = F.col("position") - F.col("lead")
    end = start + F.col("length")
    words = F.slice(
        F.split("context", " "), start - F.col("context_start") + 1, F.col("length")
    )
    candidates_df = matches_df.select(
        "doc", "n_words", "position", "context_start", "context", F.inline("placements")
    )
    return candidates_df.filter(end <= F.col("n_words")).select(
        "doc",
        "n_words",
        F.struct(start.alias("start"), end.alias("end")).alias("span"),
        F.when(start >= F.col("context_start"), F.array_join(words, " ")).alias(
            "window"
        ),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. ``spans`` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(total.alias("total"), max_end.alias("reach"))

    return F.aggregate(
        spans, F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach")), merge_span
    )["total"]


def _is_contaminated(min_percent: int) -> Column:
    n_hit = F.col("n_hit").cast("long")
    n_words = F.col("n_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _starts(items: Column, length: Column | int) -> Column:
    """Return the start index of every span of ``length`` consecutive items."""
    last_start = F.size(items) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )


def _get_consecutive_items(items: Column, start: Column, length: int) -> list[Column]:
    """Return consecutive items, null if out of bounds. In a lambda, ``slice`` would copy the whole array each time."""
    return [F.get(items, start + offset) for offset in range(length)]


def _unpack_hash(packed_hash: Column) -> Column:
    return F.shiftright(packed_hash, _POSITION_BITS)


def _unpack_position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _words() -> Column:
    return F.regexp_extract_all(
        F.translate(_text_or_empty(), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )
