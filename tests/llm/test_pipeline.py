"""Test that each pipeline stage removes its injected bad documents and keeps clean ones."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from funnelmart.llm.corpus import read_table
from funnelmart.session import write_scratch
from tests.llm.support import CLASHING_COLUMN_NAMES, EDGE_CASE_ROWS, read_stored_rows

JUNK, INSULT, COPY, NEAR_COPY, LEAK = range(-15, -10)


@pytest.fixture(scope="module")
def clean(medium_tables):
    texts = dict(read_stored_rows(medium_tables, "documents", "doc_id", "text"))
    labels = read_stored_rows(medium_tables, "labels", "doc_id", "quality", "toxic")
    return {
        doc_id: texts[doc_id]
        for doc_id, quality, toxic in labels
        if quality and not toxic
    }


def test_each_stage_removes_its_injected_documents(
    spark, medium_tables, clean, tokenizer
):
    long_texts = [text for text in clean.values() if len(text) > 8000]
    benchmark_text = read_stored_rows(medium_tables, "benchmark", "text")[0][0]
    base_texts = [" ".join(text.split(" ")[::-2]) for text in long_texts]
    # The low-quality and toxic texts are synthetic test data.
    injected_rows = [
        (JUNK, long_texts[0].replace(" ", "### ")),
        (
            INSULT,
            f"{base_texts[1]} idiot {base_texts[2][:200]} moron and worthless loser",
        ),
        (-20, base_texts[3]),
        (COPY, base_texts[3]),
        (NEAR_COPY, base_texts[3] + " again"),
        (LEAK, f"{base_texts[4]}\n{benchmark_text}"),
        *((doc_id and -100 - doc_id, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    injected_docs = spark.createDataFrame(injected_rows, "doc_id long, text string")
    docs = read_table(spark, medium_tables, "documents").unionByName(
        injected_docs, True
    )
    docs = docs.withColumns(dict.fromkeys(CLASHING_COLUMN_NAMES, docs.source))
    columns, removed_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input = docs
        docs = write_scratch(stage(spark, docs, medium_tables))
        removed = stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_by_stage[name] = {row.doc_id for row in removed.collect()}
    removed_injected_ids = [
        ids & {-20, JUNK, INSULT, COPY, NEAR_COPY, LEAK}
        for ids in removed_by_stage.values()
    ]
    assert removed_injected_ids == [{JUNK}, {INSULT}, {COPY, NEAR_COPY}, {LEAK}, set()]
    assert len(
        (removed_by_stage["quality"] | removed_by_stage["toxicity"]) & clean.keys()
    ) <= 0.01 * len(clean)
    for row in docs.collect():
        assert row.ids == tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row.n_tokens == len(row.ids)


def test_empty_tables_pass_through_all_stages(spark, small_tables, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        schema = pq.read_schema(Path(small_tables) / name)
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / name)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[-2:] == ["ids", "n_tokens"] and result.collect() == []
