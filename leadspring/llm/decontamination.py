"""Detect benchmark items in documents, including variants with different numbers, names or units.

Documents and items are normalized to templates, and their sliding windows are joined by hash.
Windows that match the same item at the same offset form an alignment. Windows that substitute
different values into the item's slots count only if the substitutions are consistent across the
alignment. The implementation uses only native Spark expressions.

A window that is mostly slots, such as a sequence of numbers, matches too many items to be a useful
join key. Candidate alignments are therefore found through anchors: verbatim windows, and windows
extended to include enough fixed (non-slot) words. Each candidate is then verified against the
item's full template.

Null or empty text never matches on either side, and an empty benchmark flags no documents. Items
are keyed by both id and text, so null and duplicate ids are safe. Duplicate documents get the same
result. Ties in coverage are broken by the largest item id. Texts are never truncated, and empty
input produces empty output. Other columns are preserved unless an output column has the same name.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspring.llm.documents import AnnotatedRows, document_key, text_or_empty
from leadspring.llm.templates import NAME, NUMBER, is_slot, with_template
from leadspring.operators.joins import semi_join, skew_join
from leadspring.sources.scratch import materialize, materialize_with_metrics

_SENTENCE_END_PATTERN = r"(?<![.!?])[.!?]++(?![^\h\v])|[。！？]|\v"


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items in documents.

    Attributes:
        window: Window size in words. A shorter item forms a single window.
        shortest_item: Minimum word count for template matching. Shorter items may be common
            phrases, so they must match whole lines or sentences exactly, ignoring case, whitespace
            and sentence-ending punctuation.
        fixed_words: Minimum number of unchanged non-numeric words in an alignment. Below this, it
            is treated as a plain sequence of values and only its verbatim windows count.
        coverage: An item matches if matching windows cover at least this fraction of its words.
        passage_words: An item also matches if at least this many covered words are unchanged.
        broadcast_windows: Maximum number of item window hashes to broadcast, which filters out
            non-matching document windows before the shuffle. Above this, all windows are shuffled.
    """

    window: int = 8
    shortest_item: int = 5
    fixed_words: int = 4
    coverage: float = 0.6
    passage_words: int = 13
    broadcast_windows: int = 4_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_item <= self.window or not 0 < self.coverage <= 1:
            raise ValueError(
                "shortest_item must be from 1 to window, and coverage from 0 to 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``reparameterised`` for each match."""
    return _find_matches(docs, benchmark, settings).drop("key")


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag, ``n_items`` and the details of the highest-coverage match."""
    best_match = F.max(F.struct("coverage", "item_id", "reparameterised")).alias("best")
    matches = (
        _find_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(best_match, F.count("*").alias("n"))
    )
    rows = AnnotatedRows(
        docs, materialize(matches.select("key", "n", "best.*")), document_key()
    )
    return rows.add(
        contaminated=rows["n"].isNotNull(),
        n_items=F.coalesce(rows["n"], F.lit(0)),
        item_id=rows["item_id"],
        coverage=F.coalesce(rows["coverage"], F.lit(0.0)),
        reparameterised=F.coalesce(rows["reparameterised"], F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows that contain a benchmark item."""
    match_counts = _find_matches(docs, benchmark, settings).groupBy("key").count()
    rows = AnnotatedRows(docs, materialize(match_counts), document_key())
    return rows.keep(rows["count"].isNull())


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    template_matches = _find_template_matches(docs, benchmark, settings)
    short_items, metrics = materialize_with_metrics(
        _hash_short_items(benchmark, settings),
        size=F.count("*"),
        widths=F.collect_set("width"),
    )
    if not metrics["size"]:
        return template_matches
    passages = _hash_passages(docs, sorted(metrics["widths"]))
    if metrics["size"] <= settings.broadcast_windows:
        passages = passages.join(
            F.broadcast(short_items.select("hash")), "hash", "left_semi"
        )
    exact_matches = skew_join(passages.distinct(), short_items, "hash").select(
        "key", "doc_id", "item_id"
    )
    exact_columns = {"coverage": F.lit(1.0), "reparameterised": F.lit(False)}
    return template_matches.unionByName(exact_matches.withColumns(exact_columns))


def _hash_short_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the ``hash`` and sentence count (``width``) of items below ``shortest_item`` words."""
    text = text_or_empty()
    items = with_template(benchmark.select("item_id", "text"), text)
    items = items.filter(F.size("words") < settings.shortest_item).select(
        "item_id",
        F.xxhash64(text).alias("mark"),
        F.xxhash64(_split_sentences(text)).alias("hash"),
        F.size(_split_sentences(text)).alias("width"),
    )
    return items.filter("width > 0").distinct()


def _hash_passages(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash every sliding window of sentences in each document, for each size in ``widths``."""
    sentences = _split_sentences(text_or_empty()).alias("sentences")
    windows = _runs(
        docs.select(document_key().alias("key"), "doc_id", sentences),
        "sentences",
        widths,
    )
    return windows.select("key", "doc_id", F.xxhash64(_part("sentences")).alias("hash"))


def _split_sentences(text: Column) -> Column:
    """Split each line into lowercase sentences, keeping spaces only between words and numbers."""
    lines = F.regexp_replace(F.lower(text), _SENTENCE_END_PATTERN, "\n")
    single_spaced = F.regexp_replace(lines, r"\h++", " ")
    normalized = F.regexp_replace(
        single_spaced, r"(?<![\p{L}\p{M}\p{N}]) | (?![\p{L}\p{N}])", ""
    )
    return F.array_remove(F.split(normalized, "\n"), "")


def _find_template_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    index, metrics = materialize_with_metrics(
        _build_item_windows(benchmark, settings),
        size=F.count("*"),
        widths=F.collect_set(F.size("was")),
        reach=F.max("reach"),
    )
    texts = docs.select(document_key().alias("key"), "doc_id", "text")
    texts = with_template(texts, text_or_empty()).drop("text")
    windows = _explode_windows(
        texts, sorted(metrics["widths"]) or [settings.window], settings
    )
    extended = _extend_window(F.lit(metrics["reach"] or 0), settings)
    anchor = F.when(F.col("loose"), F.xxhash64(extended)).alias("anchor")
    columns = ["key", "doc_id", "hash", "start", _part("words").alias("now"), anchor]
    if metrics["size"] <= settings.broadcast_windows:
        windows = windows.join(
            F.broadcast(index.select("hash")), "hash", "left_semi"
        ).select(columns)
    else:
        windows = semi_join(windows.select(columns), index, "hash")
    windows = materialize(windows.distinct())

    anchors = windows.select(
        "key", "start", F.explode(F.array("hash", "anchor")).alias("anchor")
    )
    anchor_matches = skew_join(
        anchors, index.select("anchor", "item", "place"), "anchor"
    )
    offset = (F.col("start") - F.col("place")).alias("distance")
    alignments = anchor_matches.select("key", "item", offset).distinct()
    expected = skew_join(alignments, index.drop("anchor", "reach"), "item")
    expected = expected.withColumn("start", F.col("distance") + F.col("place"))
    # The collected set is bounded by the item's window count, even with duplicate rows.
    hit = F.struct("place", "entries", "was", "now")
    aligned = skew_join(expected, windows, ["hash", "key", "start"])
    aligned = aligned.groupBy("key", "doc_id", "item", "distance")
    aligned = aligned.agg(F.collect_set(hit).alias("hits"))
    covered = aligned.select(
        "key", "doc_id", "item", F.inline(_covered_words(F.col("hits"), settings))
    )
    positions = covered.groupBy("key", "doc_id", "item", "place").agg(
        F.bool_or(~is_slot(F.col("entry")) | (F.col("was") == F.col("now"))).alias(
            "unchanged"
        )
    )
    matches = positions.groupBy("key", "doc_id", "item").agg(
        (F.count("*") / F.col("item.length")).alias("coverage"),
        F.count_if("unchanged").alias("unchanged_words"),
        F.bool_or(~F.col("unchanged")).alias("reparameterised"),
    )
    meets_coverage = F.col("coverage") >= settings.coverage
    matches = matches.filter(
        meets_coverage | (F.col("unchanged_words") >= settings.passage_words)
    )
    return matches.select(
        "key", "doc_id", "item.item_id", "coverage", "reparameterised"
    )


def _build_item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Index item windows with their ``hash``, position (``place``), template ``entries`` and words.

    Name detection is case-sensitive, so each item is also indexed in lower, upper and title case.

    ``anchor`` may be null, and ``reach`` is the word count of an extended anchor. If an item has
    too few fixed words to build one, every window with at least one fixed word is an anchor.
    """
    text = text_or_empty()
    case_variants = F.array_distinct(
        F.array(text, F.lower(text), F.upper(text), F.initcap(text))
    )
    item_variants = benchmark.select(
        "item_id",
        F.xxhash64(text).alias("mark"),
        F.explode(case_variants).alias("spelling"),
    )
    is_original = F.xxhash64("spelling") == F.col("mark")
    items = with_template(item_variants, F.col("spelling")).select(
        F.struct("item_id", "mark", F.size("words").alias("length")).alias("item"),
        "words",
        "template",
        (
            is_original & (_count_fixed_words(F.col("template")) < settings.fixed_words)
        ).alias("sparse"),
    )
    windows = _explode_windows(
        items, range(settings.shortest_item, settings.window + 1), settings
    )
    windows = windows.filter(
        F.col("width") == F.least("item.length", F.lit(settings.window))
    )
    extended = F.when(F.col("loose"), _extend_window(F.col("item.length"), settings))
    anchor = (
        F.when(~F.col("loose"), F.col("hash"))
        .when(
            F.col("sparse") & (_count_fixed_words(_part("template")) > 0), F.col("hash")
        )
        .when(F.col("extended") != "", F.xxhash64("extended"))
    )
    return (
        windows.withColumn("extended", extended)
        .select(
            "item",
            "hash",
            anchor.alias("anchor"),
            F.regexp_count("extended", F.lit(" ")).alias("reach"),
            F.col("start").alias("place"),
            _part("template").alias("entries"),
            _part("words").alias("was"),
        )
        .distinct()
    )


def _runs(df: DataFrame, array_col: str, widths: Sequence[int]) -> DataFrame:
    """Return one row per sliding window (``width``, ``start``) that fits in ``array_col``."""
    with_width = df.withColumn("width", F.explode(F.lit(list(widths))))
    max_start = F.size(array_col) - F.col("width")
    return with_width.withColumn(
        "start", F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))
    )


def _explode_windows(
    texts: DataFrame, widths: Sequence[int], settings: MatchSettings
) -> DataFrame:
    """Explode each template into one row per sliding window (``width``, ``start``) and ``hash``."""
    hashes = F.lit(None).cast("array<long>")
    for width in widths:
        hashes = F.when(
            F.col("width") == width, _window_hashes(width, settings)
        ).otherwise(hashes)
    windows = _runs(texts, "template", widths)
    windows = windows.select("*", F.posexplode(hashes).alias("loose", "hash"))
    return windows.withColumn("loose", F.col("loose") == 1)


def _window_hashes(width: int, settings: MatchSettings) -> Column:
    """Return the template hash, preceded by the verbatim hash if there are too few fixed words.

    The order matters: the caller flags the second hash as ``loose``.
    """
    positions = [F.col("start") + offset for offset in range(width)]
    entries = [F.get("template", position) for position in positions]
    num_slots = reduce(operator.add, (is_slot(entry).cast("int") for entry in entries))
    template_hash = F.xxhash64(_part("template"))
    verbatim_hash = F.xxhash64(_part("words"))
    is_distinctive = width - num_slots >= settings.fixed_words
    return F.when(is_distinctive, F.array(template_hash)).otherwise(
        F.array(verbatim_hash, template_hash)
    )


def _extend_window(max_words: Column, settings: MatchSettings) -> Column:
    """Return the shortest template span from ``start`` that has enough fixed words.

    Returns an empty string if there is no such span within ``max_words``.
    """
    lookahead = F.array_join(F.slice("template", F.col("start") + 1, max_words), " ")
    pattern = f"^(?:(?: <[^ ]++)*+ [^ ]++){{{max(0, settings.fixed_words)}}}"
    return F.regexp_extract(F.concat(F.lit(" "), lookahead), pattern, 0)


def _count_fixed_words(entries: Column) -> Column:
    return F.size(F.filter(entries, lambda entry: ~is_slot(entry)))


def _part(array_col: str) -> Column:
    return F.slice(array_col, F.col("start") + 1, F.col("width"))


def _covered_words(hits: Column, settings: MatchSettings) -> Column:
    """Return the item words covered by an alignment.

    Only verbatim windows count if substitutions are inconsistent or too few non-numeric words are
    unchanged.
    """
    words = _aligned_words(hits)
    exact_hits = F.filter(hits, lambda hit: hit.was == hit.now)
    unchanged = F.filter(
        words, lambda word: (word.was == word.now) & (word.entry != NUMBER)
    )
    has_enough_words = (
        F.size(F.array_distinct(unchanged["place"])) >= settings.fixed_words
    )
    return F.when(
        has_enough_words & _has_consistent_substitutions(words), words
    ).otherwise(_aligned_words(exact_hits))


def _aligned_words(hits: Column) -> Column:
    """Flatten matched windows into one struct per word.

    Each has the position (``place``), template ``entry``, item word (``was``) and document word
    (``now``).
    """

    def to_word_structs(hit: Column) -> Column:
        return F.transform(
            hit.entries,
            lambda entry, offset: F.struct(
                (hit.place + offset).alias("place"),
                entry.alias("entry"),
                hit.was[offset].alias("was"),
                hit.now[offset].alias("now"),
            ),
        )

    return F.flatten(F.transform(hits, to_word_structs))


def _has_consistent_substitutions(words: Column) -> Column:
    """Check that each slot value has a single replacement and distinct names stay distinct."""

    def count_distinct(slots: Column, *fields: str) -> Column:
        values = F.transform(
            slots, lambda slot: F.concat_ws(" ", *(slot[name] for name in fields))
        )
        return F.size(F.array_distinct(values))

    slots = F.filter(words, lambda word: is_slot(word.entry))
    names = F.filter(words, lambda word: word.entry == NAME)
    is_consistent = count_distinct(slots, "was", "now") == count_distinct(slots, "was")
    return is_consistent & (
        count_distinct(names, "was", "now") == count_distinct(names, "now")
    )
