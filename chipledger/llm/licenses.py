"""Find license names and notices in documents by n-gram matching and diagonal voting.

Each document's word n-grams are joined to the templates' n-grams by hash. Each match votes for its
*diagonal*: the position in the document minus the position in the template. An exact copy of a
template has all its matches on one diagonal. Inserted or deleted words shift later matches to a
nearby one, so nearby diagonals are merged into bands. The matches in a band are then verified as
local alignments: the words must be equal, in the same order, and cover enough of the template.

Only matches are shuffled, once, and never the full texts. Only built-in functions are used.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chipledger.llm.corpus import DOCUMENTS, select_docs_with_id
from chipledger.llm.license_templates import TEMPLATES, Template
from chipledger.sources.tables import read_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# N-gram sizes: names use bigrams, and notices use longer n-grams that are rare in ordinary prose.
_NAME_WIDTH, _NOTICE_WIDTH = 2, 4
_CHAIN_TYPE = "struct<aligned int, first int, last struct<at int, template_at int>>"
_SPAN_TYPE = "struct<first_word long, last_word long, label string, base boolean, similarity double>"


def _words(text_col: str) -> Column:
    lowered = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, max_drift: int = 8
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, and the `spans` that match a template.

    Each span has a zero-based `first_word` and `last_word`, the template's `label` and `base`,
    and a `similarity`: the aligned word count divided by the length of the template or the span,
    whichever is longer. Text is tokenised on non-alphanumeric ASCII characters, and A to Z are
    lower-cased. A template needs at least two words. Unless it requires an exact match, up to
    `max_drift` words may be inserted or deleted at any one position.

    Null or empty texts have no words and no spans, and long texts are never truncated. Among
    overlapping alignments the most similar is kept, with ties going to the first. Rows without an
    id are dropped, and duplicate rows count once. Empty input returns no rows.
    """
    matches = _match_ngrams(
        select_docs_with_id(docs), _build_template_ngrams(docs.sparkSession, templates)
    )
    spans = _verify_bands(
        _group_into_bands(matches.repartition("doc_id"), max_drift), max_drift
    )
    return spans.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.array_sort(F.collect_list("span")).alias("spans"),
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Emit the position `at` and `hash` of each `width`-word n-gram, always including position 0."""

    def hash_ngram(width: int) -> Column:
        return F.xxhash64(
            *(F.get("words", F.col("at") + offset) for offset in range(width))
        )

    name_hash = F.when(F.col("width") == _NAME_WIDTH, hash_ngram(_NAME_WIDTH))
    return df.withColumn(
        "at", F.explode(F.expr("sequence(0, greatest(size(words) - width, 0))"))
    ).withColumn("hash", name_hash.otherwise(hash_ngram(_NOTICE_WIDTH)))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return all template n-grams. The row count is bounded by the templates' total word count."""
    if (
        min(
            (len(re.findall(_WORD_PATTERN, t.wording.lower())) for t in templates),
            default=0,
        )
        < _NAME_WIDTH
    ):
        raise ValueError(
            f"there must be templates, each of at least {_NAME_WIDTH} words"
        )
    template_structs = [
        F.struct(
            F.lit(index).alias("number"),
            *(F.lit(value).alias(name) for name, value in template._asdict().items()),
        )
        for index, template in enumerate(templates)
    ]
    is_name = F.size("words") < 2 * _NOTICE_WIDTH
    tokenized = (
        spark.range(0, 1, numPartitions=1)
        .select(F.inline(F.array(*template_structs)))
        .withColumn("words", _words("wording"))
        .withColumn("width", F.when(is_name, _NAME_WIDTH).otherwise(_NOTICE_WIDTH))
    )
    return _explode_ngrams(tokenized).selectExpr(
        "struct(number, label, base, min_similarity, width, size(words) AS length) AS template",
        "at AS template_at",
        "hash AS template_hash",
        "slice(words, at + 1, width) AS template_words",
    )


def _match_ngrams(texts: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return n-grams that match a template, plus placeholder rows that carry document lengths."""
    doc_ngrams = _explode_ngrams(
        texts.select("doc_id", _words("text").alias("words")).withColumn(
            "width", F.explode(F.lit([_NAME_WIDTH, _NOTICE_WIDTH]))
        )
    )
    return (
        doc_ngrams.join(
            F.broadcast(template_ngrams),
            F.col("hash") == F.col("template_hash"),
            "left",
        )
        .where("template IS NOT NULL OR at = 0")
        .selectExpr(
            "doc_id",
            "size(words) AS n_words",
            "if(slice(words, at + 1, width) = template_words, template, NULL) AS template",
            "at",
            "template_at",
        )
    )


def _allowed_drift(max_drift: int) -> Column:
    return F.when(F.col("template.min_similarity") < 1, max_drift).otherwise(0)


def _group_into_bands(matches: DataFrame, max_drift: int) -> DataFrame:
    """Group matches by diagonal, and merge diagonals within the allowed drift into bands."""
    keys = ["doc_id", "n_words", "template"]
    diagonals = matches.groupBy(
        *keys, F.expr("at - template_at").alias("diagonal")
    ).agg(F.collect_set(F.struct("at", "template_at")).alias("votes"))
    window = Window.partitionBy(*keys).orderBy("diagonal")
    drift = _allowed_drift(max_drift)
    return (
        diagonals.withColumn(
            "apart", F.col("diagonal") - F.lag("diagonal").over(window) > drift
        )
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy(*keys, "band")
        .agg(F.array_sort(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _verify_bands(bands: DataFrame, max_drift: int) -> DataFrame:
    """Return a row per `span` that meets the similarity threshold, or a null span if a band has none.

    Each match extends the best compatible *chain* or starts a new one. Only chains that end within
    a template's length of the match can be extended, so the cost is linear in the band size.
    """
    width = F.col("template.width")
    length = F.col("template.length")
    drift = _allowed_drift(max_drift)

    def find_best_chain(match: Column, active_chains: Column) -> Column:
        def make_chain(n_aligned: Column, first_word: Column) -> Column:
            return F.struct(
                n_aligned.alias("aligned"),
                first_word.alias("first"),
                match.alias("last"),
            )

        def extend_chain(chain: Column) -> Column:
            doc_gap = match.at - chain.last.at
            template_gap = match.template_at - chain.last.template_at
            # Count only the words past the previous match in both the document and the template.
            gain = F.least(width, doc_gap, template_gap)
            can_extend = (gain > 0) & (F.abs(doc_gap - template_gap) <= drift)
            return F.when(can_extend, make_chain(chain.aligned + gain, chain.first))

        return F.greatest(
            F.array_max(F.transform(active_chains, extend_chain)),
            make_chain(width, match.at),
        )

    def update_spans(spans: Column, chain: Column) -> Column:
        last_word = chain.last.at + width - 1
        prev_span = F.try_element_at(spans, F.lit(-1))
        similarity = chain.aligned / F.greatest(length, last_word - chain.first + 1)
        span = F.struct(
            chain.first, last_word, "template.label", "template.base", similarity
        )
        overlaps = F.coalesce(prev_span.last_word >= chain.first, F.lit(False))
        is_better = ~overlaps | (similarity > prev_span.similarity)
        other_spans = F.slice(spans, 1, F.size(spans) - overlaps.cast("int"))
        is_accepted = (similarity >= F.col("template.min_similarity")) & is_better
        return F.when(
            is_accepted, F.array_append(other_spans, span.cast(_SPAN_TYPE))
        ).otherwise(spans)

    def merge_match(state: Column, match: Column) -> Column:
        def build_next_state(chain: Column) -> Column:
            active_chains = F.filter(
                state.growing, lambda prev: match.at - prev.last.at <= length + drift
            )
            spans = update_spans(state.spans, chain)
            return F.struct(
                F.array_append(active_chains, chain).alias("growing"),
                spans.alias("spans"),
            )

        return F.transform(
            F.array(find_best_chain(match, state.growing)), build_next_state
        )[0]

    initial_state = F.struct(F.array(), F.array())
    initial_state = initial_state.cast(
        f"struct<growing array<{_CHAIN_TYPE}>, spans array<{_SPAN_TYPE}>>"
    )
    return bands.withColumn(
        "span", F.explode_outer(F.aggregate("votes", initial_state, merge_match).spans)
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses whose name or notice it contains.

    `n_base`, `first_word`, `last_word` and `base_labels` summarise mentions of the MIT, Apache or
    General Public License by name. `labels` lists all matched labels, and `score` is the highest
    similarity.
    """

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    doc_spans = find_license_spans(read_table(spark, data_dir, DOCUMENTS))
    return doc_spans.withColumn(
        "named", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"),
        F.array_max("named.first_word").alias("last_word"),
        format_labels("named.label").alias("base_labels"),
        format_labels("spans.label").alias("labels"),
        F.zeroifnull(F.array_max("spans.similarity")).alias("score"),
    )
