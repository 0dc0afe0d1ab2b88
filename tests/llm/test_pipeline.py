"""Tests for each stage of the corpus pipeline. The texts, insults and secret key are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postpulse.sources.workspace import materialize
from tests.llm.corpus import TextGenerator, with_conflicting_columns
from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(directory, documents, labels, benchmark):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, documents), directory / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels),
        directory / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark),
        directory / "benchmark.parquet",
    )
    return str(directory)


@pytest.fixture
def corpus(tmp_path):
    """Write a corpus where every fourth document is toxic and return its directory and single benchmark item."""
    generator = TextGenerator(1)
    benchmark_item = generator.text(30)
    texts = [
        generator.text(80) + " blockhead scoundrel" * 2 * (doc_id % 4 == 0)
        for doc_id in range(200)
    ]
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    return (
        write_tables(
            tmp_path,
            documents,
            [(n, int(n % 4 == 0)) for n in range(200)],
            [(1, benchmark_item)],
        ),
        benchmark_item,
    )


def test_each_stage_removes_only_targeted_content(spark, corpus, plain_ids):
    (input_dir, benchmark_item), generator = corpus, TextGenerator(2)
    clean_text = generator.text(200)
    long_text = generator.text(30_000)
    texts = {
        1: None,
        2: "",
        3: clean_text,
        4: long_text,
        5: "so token = '4f9c1e07ab52d83c6e10f7b9'",
        None: clean_text,
    }
    texts |= {
        6: f"{generator.text(30)} blockhead scoundrel",
        7: clean_text,
        8: f"{clean_text} more",
        9: f"{generator.text(99)} {benchmark_item}",
    }
    records = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*texts.items(), (3, clean_text)]
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, *records))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [{6}, {7, 8}, {9}, set()], strict=True
    ):
        clean_df = materialize(stage(spark, docs_df, input_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert clean_df.dtypes == docs_df.dtypes and {
            row.doc_id for row in clean_df.collect()
        } == set(texts)
        docs_df = clean_df
    texts[5] = "so token = '[SECRET]'"
    assert all(
        row.text == texts[row.doc_id] and (row.n_chars or 0) == len(row.text or "")
        for row in docs_df.collect()
    )
    pieces = pack(spark, docs_df, input_dir).orderBy("piece").collect()
    for doc_id, text in texts.items():
        token_bytes = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert np.frombuffer(token_bytes, "<u2").tolist() == plain_ids(text) + [2]


def test_pipeline_packs_clean_documents(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus[0])
    assert sorted(row.doc_id for row in packed_df.collect()) == [
        doc_id for doc_id in range(200) if doc_id % 4
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).isEmpty()
