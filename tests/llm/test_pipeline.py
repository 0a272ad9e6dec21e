"""Pipeline tests on a synthetic corpus with bad documents injected for each filter stage."""

import pytest

import corpus_pipeline
from tests.llm.support import corpus, generate_prose
from tests.support import create_dataframe, rows_of

CLEAN_DOCS = {n: generate_prose(150, seed=n) for n in range(100)} | {
    100: None,
    101: generate_prose(20_000, seed=101),
}
BENCHMARK_ITEM = generate_prose(30, seed=999)
BAD_DOCS_BY_STAGE = {
    "toxicity": {
        n: f"{generate_prose(150, seed=n)} grobnik snarfle grobnik"
        for n in range(200, 230)
    },
    "exact_dedup": {
        300: CLEAN_DOCS[1],
        301: CLEAN_DOCS[2].replace(" ", "", 3),
        302: "",
    },
    "ngram_jaccard_join": {
        400: f"{CLEAN_DOCS[3]} and more",
        401: f"Before {CLEAN_DOCS[101]}",
    },
    "benchmark_decontamination": {
        500: f"{generate_prose(90, seed=500)} {BENCHMARK_ITEM.upper()}"
    },
}


def write_test_data(spark, data_dir, texts):
    labels = [(n, int(n in BAD_DOCS_BY_STAGE["toxicity"])) for n in texts if n < 300]
    tables = {
        "documents": corpus(spark, [], *texts.items()),
        "labels": create_dataframe(spark, "doc_id long, toxic int", labels),
        "benchmark": create_dataframe(
            spark, "item_id long, text string", [(0, BENCHMARK_ITEM)] * bool(texts)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    texts = CLEAN_DOCS | {
        n: text
        for bad_docs in BAD_DOCS_BY_STAGE.values()
        for n, text in bad_docs.items()
    }
    return write_test_data(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_filter_removes_only_its_target_documents(spark, planted_dir, tmp_path):
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    docs_df = docs_df.union(corpus(spark, [], (5, CLEAN_DOCS[5]), (None, "no id")))
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        stage_fn(spark, docs_df, planted_dir).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        removed_ids = {row["doc_id"] for row in rows_of(input_df.subtract(docs_df))}
        assert removed_ids - {None} == set(BAD_DOCS_BY_STAGE[name])
    assert docs_df.count() == len(CLEAN_DOCS)


def test_pipeline_packs_only_clean_documents(spark, planted_dir):
    assert {
        row["doc_id"] for row in rows_of(corpus_pipeline.run(spark, planted_dir))
    } == set(CLEAN_DOCS)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        rows_of(corpus_pipeline.run(spark, write_test_data(spark, tmp_path, {}))) == []
    )
