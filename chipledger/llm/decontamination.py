"""Find benchmark passages in training documents, allowing for word substitutions.

An *overlap* is a window of words that a document shares with a benchmark item, up to a few
substitutions. A *spaced seed* hashes the words at the 1 positions of a fixed mask and ignores the
0 positions, so it still matches when the substitutions fall in the gaps. Both sides are joined on
their seeds, and the windows around each hit are then compared word by word.

The corpus is scanned once, regardless of benchmark size. A bounded Bloom filter prefilters its
seeds during the scan, so only the hits and a few words of context are shuffled. Skewed seeds are
spread across tasks. All windows around a hit are verified at once using bitmasks, and merged per
alignment in the same task. Only built-in functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    select_docs_with_id,
    null_to_empty,
)
from chipledger.llm.spaced_seeds import SeedFamily, mask_offsets
from chipledger.operators.grouping import skew_join
from chipledger.operators.screening import possibly_among
from chipledger.sources.scratch import stage, stage_and_measure, workspace
from chipledger.sources.tables import read_tables

_LETTER = r"\p{L}\p{M}\p{N}"
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPTS = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
# An alignment's matched words are stored as bitmasks, with this many words per block.
_BLOCK_SIZE = 32


def _words(column: str) -> Column:
    word_pattern = f"[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]+|[{_LETTER}]"
    return F.regexp_extract_all(F.lower(null_to_empty(column)), F.lit(word_pattern), 0)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = SeedFamily(),
    sieve_words: int = 1 << 21,
) -> DataFrame:
    """Return one row per alignment where a document overlaps a benchmark item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, `first_word` and `last_word` (zero-based document positions
    of the first and last match), `item_word` (item position of the first match) and the
    `matched_words` count. Words are case-insensitive runs of letters and digits, or single
    characters in scripts without spaces. All items are checked, even single-word ones.
    `sieve_words` is the Bloom filter size. It does not affect the result and should be at least a
    third of the benchmark's word count.

    Null texts, empty texts and empty tables produce no overlaps. Texts are never truncated, and
    repetitive ones produce a row for every matching alignment. Documents with a null id are
    dropped, but items with a null id are kept. Duplicate rows count once.
    """
    items, window_sizes = stage_and_measure(
        benchmark.select("item_id", _words("text").alias("words"))
        .withColumn("window", F.least(F.size("words"), F.lit(family.window)))
        .where("window > 0"),
        F.collect_set("window"),
    )
    windows_by_mask = {}
    for window in sorted(window_sizes) or [family.window]:
        for mask in family.masks_for(window):
            windows_by_mask.setdefault(mask, []).append(window)
    # A window can start up to this many words before a seed it contains.
    lookback = max(sizes[-1] - len(mask) for mask, sizes in windows_by_mask.items())
    context = F.array(
        *(
            F.get("words", F.col("at") + offset)
            for offset in range(-lookback, family.window)
        )
    )

    doc_words = select_docs_with_id(docs).select(
        "doc_id", _words("text").alias("words")
    )
    with workspace(docs.sparkSession) as materialize:
        seeds = (
            _generate_seeds(items, list(windows_by_mask))
            .where(_mask_matches_window(windows_by_mask))
            .withColumn("theirs", context)
        )
        index = materialize(
            seeds.selectExpr("seed", "item_id", "window", "at AS item_at", "theirs")
        )
        prefiltered = possibly_among(
            _generate_seeds(doc_words, list(windows_by_mask)),
            index,
            "seed",
            sieve_words,
        )
        hits = materialize(
            prefiltered.select("seed", "doc_id", "at", context.alias("ours"))
        )
        pairs = skew_join(hits, index, ["seed"], ["doc_id", "at"])
        return stage(
            _merge_alignments(_verify_candidates(pairs, family, lookback), lookback)
        )


def _generate_seeds(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Generate a `seed` row for each `mask` index and each position `at` where it fits `words`."""
    spans = [
        F.struct(F.lit(mask_idx).alias("mask"), F.lit(len(mask)).alias("span"))
        for mask_idx, mask in enumerate(masks)
    ]
    hashes = [
        F.when(
            F.col("mask") == mask_idx,
            F.xxhash64(
                "mask",
                *(
                    F.get("words", F.col("at") + offset)
                    for offset in mask_offsets(mask)
                ),
            ),
        )
        for mask_idx, mask in enumerate(masks)
    ]
    last_start = F.size("words") - F.col("span")
    return (
        df.select("*", F.inline(F.array(*spans))).withColumn(
            "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
        )
        # Use a generator because a projection would be inlined into every expression that uses it.
        .withColumn("seed", F.explode(F.array(F.coalesce(*hashes, F.lit(0)))))
    )


def _mask_matches_window(windows_by_mask: Mapping[str, list[int]]) -> Column:
    """Check whether a row's `mask` applies to its `window` size."""
    return F.array_contains(
        F.get(F.lit(list(windows_by_mask.values())), "mask"), F.col("window")
    )


def _verify_candidates(
    pairs: DataFrame, family: SeedFamily, lookback: int
) -> DataFrame:
    """Add a `matched` bitmask of the words around the seed that match within any overlap."""

    def build_bitmask(predicate: str) -> Column:
        positions = range(lookback + family.window)
        return F.expr(
            " | ".join(f"if({predicate.format(n)}, {1 << n}L, 0L)" for n in positions)
        )

    def build_match_sql(start: int) -> str:
        window = f"shiftleft(shiftleft(1L, window) - 1, {start})"
        is_overlap = (
            f"(absent & {window}) = 0 AND bit_count(~equal & {window}) <= replaceable"
        )
        return f"if({is_overlap}, equal & {window}, 0L)"

    max_substitutions = F.lit(list(map(family.replaceable, range(family.window + 1))))
    comparison_columns = {
        "absent": build_bitmask("ours[{0}] IS NULL OR theirs[{0}] IS NULL"),
        "equal": build_bitmask("ours[{0}] = theirs[{0}]"),
        "replaceable": F.get(max_substitutions, "window"),
    }
    matched = F.expr(" | ".join(map(build_match_sql, range(lookback + 1))))
    return pairs.withColumns(comparison_columns).withColumn("matched", matched)


def _merge_alignments(pairs: DataFrame, lookback: int) -> DataFrame:
    """Merge the matched words of each alignment. A pair's matches span at most two blocks."""
    shifted = F.col("placed")
    halves = F.array(
        shifted.bitwiseAND((1 << _BLOCK_SIZE) - 1), F.shiftright(shifted, _BLOCK_SIZE)
    )
    block_start = f"int(block * {_BLOCK_SIZE}) - {lookback} + diagonal"
    return (
        pairs.withColumn(
            "placed", F.expr(f"shiftleft(matched, item_at % {_BLOCK_SIZE})")
        )
        .select("*", F.posexplode(halves).alias("half", "bits"))
        .where("bits != 0")
        .groupBy(
            "doc_id",
            "item_id",
            F.expr("at - item_at AS diagonal"),
            F.expr(f"item_at DIV {_BLOCK_SIZE} + half AS block"),
        )
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("doc_id", "item_id", "diagonal")
        .agg(
            F.expr(f"min({block_start} + bit_count((bits & -bits) - 1)) AS first_word"),
            F.expr(f"max({block_start} + length(bin(bits)) - 1) AS last_word"),
            F.expr("int(sum(bit_count(bits))) AS matched_words"),
        )
        .withColumn("item_word", F.col("first_word") - F.col("diagonal"))
        .select(
            "doc_id", "item_id", "first_word", "last_word", "item_word", "matched_words"
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap a benchmark item or have a null id, preserving all columns."""
    contaminated = find_benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    clean = docs.where(F.col("doc_id").isNotNull()).join(
        contaminated, "doc_id", "left_anti"
    )
    return clean.to(docs.schema)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and how many benchmark items it overlaps."""
    docs, benchmark = read_tables(spark, data_dir, DOCUMENTS, BENCHMARK)
    leaks = (
        find_benchmark_overlaps(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            F.count_distinct("item_id").alias("items"),
            F.max("matched_words").alias("longest"),
        )
    )
    doc_ids = select_docs_with_id(docs).select("doc_id").distinct()
    return doc_ids.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "longest IS NOT NULL AS contaminated",
        "zeroifnull(items) AS n_items",
        "bigint(zeroifnull(longest)) AS matched_words",
    )
