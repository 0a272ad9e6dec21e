"""Build training sequences from raw documents: filter toxicity, deduplicate, decontaminate, pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last are filters that return rows of `documents` unchanged.

Null text is treated as empty, and all empty texts count as duplicates. The first deduplication
drops rows with a null id and duplicate rows. No stage truncates text, and packing splits long
documents across sequences. Exact deduplication keeps the longest document and near-deduplication
keeps the first, with ties broken by lowest id. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from chipledger.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from chipledger.llm.decontamination import drop_contaminated
from chipledger.llm.exact_copies import drop_exact_duplicates
from chipledger.llm.near_copies import drop_near_duplicates
from chipledger.llm.packing import pack_sequences
from chipledger.llm.toxicity import drop_toxic, fit_toxicity_model
from chipledger.sources.scratch import stage, workspace
from chipledger.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table."""
    return drop_toxic(docs, fit_toxicity_model(docs, read_table(spark, sf_dir, LABELS)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning the chunks with their token ids."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet."""
    *filters, last_filter, pack_fn = (stage_fn for _, stage_fn in STAGES)
    docs = read_table(spark, sf_dir, DOCUMENTS)
    with workspace(spark) as materialize:
        for filter_fn in filters:
            docs = materialize(filter_fn(spark, docs, sf_dir))
        docs = stage(last_filter(spark, docs, sf_dir))
    return pack_fn(spark, docs, sf_dir)
