"""Test each pipeline stage on a synthetic corpus containing low-quality and duplicate documents."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.rows import values

JUNK, SHORT, FOREIGN, COPY, NEAR_COPY = range(1000, 1005)
parametrize_stages = pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(20)
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        {"text": prose(rng, 9000 if n == 0 else 90), "source": "abc"[n % 3]}
        for n in range(300)
    ]
    rows += [{"text": prose(rng, 90).replace(" ", "$$ ")} for _ in range(30)]
    texts_to_drop = [
        prose(rng, 90).replace(" ", "## "),
        "too short",
        prose(rng, 90, "dd"),
    ]
    texts_to_drop += [rows[1]["text"], rows[0]["text"] + " ka"]
    for doc_id, text in enumerate(texts_to_drop, JUNK):
        rows.append(
            {
                "doc_id": doc_id,
                "text": text,
                "lang": None if doc_id == FOREIGN else "aa",
            }
        )
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(n, int(n < 300)) for n in range(330)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stage_outputs_and_end_to_end_run(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results.append(docs.collect())
    quality_filtered, language_filtered, deduplicated, mixed, packed = results
    clean_ids = list(range(300))
    assert sorted(row.doc_id for row in quality_filtered) == [
        *clean_ids,
        FOREIGN,
        COPY,
        NEAR_COPY,
    ]
    assert sorted(row.doc_id for row in language_filtered) == [
        *clean_ids,
        COPY,
        NEAR_COPY,
    ]
    assert sorted(row.doc_id for row in deduplicated) == clean_ids

    words_per_source = Counter(
        row.source for row in mixed for _ in split_words(row.text)
    )
    total = sum(len(split_words(row.text)) for row in deduplicated)
    assert words_per_source == pytest.approx(
        {"a": total / 6, "b": total / 3, "c": total / 2}, abs=0.5
    )
    assert all(row.n_chars == len(row.text) for row in mixed)

    before, after = (
        Counter((row.doc_id, w) for row in rows for w in split_words(row.text))
        for rows in results[3:]
    )
    assert before == after and all(
        row.position + row.length <= row.capacity for row in packed
    )

    pipeline_df = corpus_pipeline.run(spark, data_dir)
    assert values(pipeline_df, "*") == values(docs, "*")
    output_dir = Path(pipeline_df.inputFiles()[0].removeprefix("file:")).parent
    assert list(output_dir.parent.iterdir()) == [output_dir]


@parametrize_stages
def test_handles_edge_case_rows_and_conflicting_columns(spark, data_dir, name):
    text = prose(random.Random(21), 60)
    text_only = {
        "doc_id": None,
        "text": prose(random.Random(22), 60),
        "lang": None,
        "source": None,
        "n_chars": None,
    }
    rows = [
        *EDGE_CASE_TEXTS[:4],
        {"doc_id": 9, "text": text},
        {"doc_id": 9, "text": text},
        text_only,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "verdict _verdict quality kept size key row component_id",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    expected_ids = {
        "quality_rules": [None, 9, 9],
        "language_id": [None, 3, 9, 9],
        "simhash_near_dedup": [None, 0, 3, 9],
        "best_fit_packing": [None, 0, 1, 2, 3, 9, 9],
    }
    if name == "source_mixing":
        words_per_source = Counter(
            row.source for row in result_df.collect() for _ in split_words(row.text)
        )
        assert words_per_source == {"web": 60, None: 121}
    else:
        assert [doc_id for (doc_id,) in values(result_df, "doc_id")] == expected_ids[
            name
        ]
    if name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes


@parametrize_stages
def test_empty_input(spark, data_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), data_dir
        ).collect()
        == []
    )
