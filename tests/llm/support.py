"""Helpers for building small test corpora and checking results. All text is synthetic."""

import random
from string import ascii_lowercase

import duckdb
from pyspark.sql import DataFrame, SparkSession

from chipledger.jobs import Job, equivalent_sql
from tests.support import assert_same_rows, create_dataframe, rows_of

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "words",
        "score",
        "found",
        "counts",
        "row",
        "group",
        "rest",
        "digest",
        "leader",
        "anchor",
    ),
    *(
        "at",
        "seed",
        "span",
        "size",
        "bytes",
        "run",
        "shard",
        "label",
        "part",
        "speaker",
        "_salt",
    ),
    *(
        "line",
        "lines",
        "kept",
        "lost",
        "runs",
        "collapsed",
        "best",
        "path",
        "tokens",
        "depth",
    ),
    *(
        "opening",
        "is_open",
        "is_choice",
        "is_chosen",
        "copies",
        "stays",
        "_word",
        "_bits",
    ),
)


def generate_words(count: int, seed: int, vocab_size: int = 2000) -> list[str]:
    """Sample random words from a fixed synthetic vocabulary."""
    vocab_rng = random.Random(0)
    vocab = [
        "".join(vocab_rng.choices(ascii_lowercase, k=3 + n % 6))
        for n in range(vocab_size)
    ]
    return random.Random(seed).choices(vocab, k=count)


def generate_prose(word_count: int, seed: int) -> str:
    """Generate synthetic text with nine words per sentence."""
    words = generate_words(word_count, seed)
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Ünïcödé 漢字 🙂 \x00 end",
    "z" * 50_000,
]


def corpus(
    spark: SparkSession, texts: list[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build documents with IDs from 0, plus `extra_rows` and columns that must not affect results."""
    return with_conflicting_columns(
        create_dataframe(
            spark, "doc_id long, text string", [*enumerate(texts), *extra_rows]
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr(*extra_columns, "*")


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = rows_of(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_matches_sql(spark: SparkSession, job: Job, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(equivalent_sql(job)).to_arrow_table()
    actual = job(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
