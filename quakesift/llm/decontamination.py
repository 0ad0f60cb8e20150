"""Detect benchmark contamination in documents with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles. A document that contains the window contains all of them, so
the prefix to join on is a single shingle: the rarest one in the corpus. A match on that shingle determines the window's
candidate start position. If the window fits within the document there, the candidate is verified word by word.

The corpus is scanned once and full texts are never shuffled: each occurrence of a benchmark shingle carries only the
surrounding words needed for verification.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakesift.llm.frames import merge_intervals
from quakesift.llm.id_sets import exclude_ids
from quakesift.llm.tables import drop_null_ids, select_texts
from quakesift.operators.joins import lookup_join
from quakesift.runtime import materialize, materialize_aggregate, stash

WINDOW_WORDS = 10
# Maximum number of shingle hashes per broadcast. Larger benchmarks are split into blocks, with one corpus scan each.
SHINGLES_PER_SCAN = 4_000_000

_SHINGLE_WORDS = 5
# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _tokenize_text() -> Column:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return F.array_remove(
        F.split(
            F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
            _SEPARATOR,
        ),
        "",
    )


def _window_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per shingle of each distinct window: window, item_ids, width, offset and the shingle hash."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize_text().alias("words")
    ).where("size(words) > 0")
    starts = f"sequence(1, greatest(1, size(words) - {window_words} + 1))"
    window_expr = f"explode(transform({starts}, at -> slice(words, at, {window_words}))) AS window"
    windows = items.selectExpr("item_id", window_expr)
    windows = windows.groupBy("window").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    with_width = windows.withColumn(
        "width", F.least(F.size("window"), F.lit(_SHINGLE_WORDS))
    )
    with_offset = with_width.withColumn(
        "offset", F.expr("explode(sequence(0, size(window) - width))")
    )
    return with_offset.withColumn(
        "shingle", F.expr("xxhash64(slice(window, offset + 1, width))")
    )


def _scan_for_shingles(
    docs: DataFrame, hashes: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return each occurrence of a shingle hash with its context, plus a row for position 0 of every document."""
    valid_widths = F.array_intersect(
        F.lit(widths), F.expr(f"sequence(0, least(size(words), {_SHINGLE_WORDS}))")
    )
    tokenized = docs.select("doc_id", _tokenize_text().alias("words")).withColumn(
        "width", F.explode_outer(valid_widths)
    )
    positions = tokenized.withColumn(
        "place", F.expr("explode_outer(sequence(0, greatest(0, size(words) - width)))")
    )
    join_condition = F.expr("xxhash64(slice(words, place + 1, width)) = shingle")
    joined = positions.join(F.broadcast(hashes), join_condition, "left").where(
        "shingle IS NOT NULL OR place = 0"
    )
    # A shingle shorter than _SHINGLE_WORDS is an entire window, so it needs no surrounding context.
    context_radius = f"IF(width < {_SHINGLE_WORDS}, 0, {window_words} - width)"
    return joined.withColumn(
        "context_start", F.expr(f"greatest(0, place - {context_radius})")
    ).selectExpr(
        *["doc_id", "size(words) AS n_words", "place", "shingle", "context_start"],
        f"IF(shingle IS NULL, NULL, slice(words, context_start + 1, width + 2 * {context_radius})) AS context",
    )


def _find_occurrences(
    docs: DataFrame, shingles: DataFrame, window_words: int, shingles_per_scan: int
) -> DataFrame:
    n_hashes, widths = shingles.agg(
        F.count_distinct("shingle"), F.collect_set("width")
    ).first()
    n_blocks = max(1, -(-n_hashes // shingles_per_scan))
    hashes = shingles.select("shingle").distinct()
    blocks = (
        hashes.where(F.pmod("shingle", F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    scans = (
        _scan_for_shingles(
            docs, block, sorted(widths) or [_SHINGLE_WORDS], window_words
        )
        for block in blocks
    )
    return stash(reduce(DataFrame.union, scans))


def _build_prefix_index(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Index windows by their rarest shingle, excluding windows with a shingle that never occurs in the corpus."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    counted = shingles.join(frequencies, "shingle", "left").fillna({"frequency": 0})
    rarest = counted.groupBy("window", "item_ids").agg(
        F.min(F.struct("frequency", "shingle", "offset")).alias("first")
    )
    prefixes = rarest.where("first.frequency > 0").select(
        "window", "item_ids", "first.*"
    )
    return prefixes.groupBy("shingle").agg(
        F.collect_list(F.struct("window", "item_ids", "offset")).alias("windows")
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, n_words) for all documents and (doc_id, start, end, item_ids) for all window matches."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    shingles = materialize(_window_shingles(benchmark, window_words))
    scanned = _find_occurrences(
        drop_null_ids(select_texts(docs)), shingles, window_words, block_size
    )
    occurrences = scanned.where("shingle IS NOT NULL")
    candidates = lookup_join(
        occurrences,
        materialize_aggregate(_build_prefix_index(shingles, occurrences)),
        ["shingle"],
    )
    spans = candidates.select(
        "doc_id", "n_words", "place", "context_start", "context", F.inline("windows")
    )
    spans = spans.withColumn("start", F.expr("place - offset")).withColumn(
        "end", F.expr("start + size(window)")
    )
    is_match = "slice(context, start - context_start + 1, size(window)) = window"
    matches = spans.where(
        f"IF(start >= context_start AND end <= n_words, {is_match}, false)"
    )
    lengths = (
        scanned.where("place = 0")
        .groupBy("doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"))
    )
    return lengths, matches.select("doc_id", "start", "end", "item_ids")


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingles_per_scan: int = SHINGLES_PER_SCAN,
) -> DataFrame:
    """Return one row per document: doc_id, n_words, the word ``spans`` that match windows, and their ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. Spans are half-open, zero-based and merged when they overlap or are adjacent; item
    ids are sorted as strings. Null or empty text has no words. Items with a null id contribute spans but are not
    listed. Duplicate rows in either table count once, and documents with a null id are excluded.
    """
    lengths, matches = _search(docs, benchmark, window_words, shingles_per_scan)
    spans = merge_intervals(matches.drop("item_ids"), ["doc_id"]).groupBy("doc_id")
    spans = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    items = matches.select("doc_id", F.explode("item_ids").alias("item_id")).groupBy(
        "doc_id"
    )
    items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    overlap = lengths.join(spans, "doc_id", "left").join(items, "doc_id", "left")
    return overlap.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingles_per_scan: int = SHINGLES_PER_SCAN,
) -> DataFrame:
    """Drop rows with a null id or any match as defined by ``find_benchmark_overlap``, preserving all columns."""
    _, matches = _search(docs, benchmark, window_words, shingles_per_scan)
    return exclude_ids(docs, matches)
