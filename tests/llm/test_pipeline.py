"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dockhour.llm.corpus import DOCUMENT_COLUMNS
from dockhour.llm.jobs import TOKENIZER_FILE
from tests.building import read_parquet_records
from tests.llm.building import documents, edge_case_documents, prose


def test_stage_outputs_propagate_to_token_ids(spark, tmp_path, tokenizer_dir):
    rows = [(n, prose(n, 200), "xx", "a" if n < 24 else "b") for n in range(30)]
    rows += [
        (30, f"{prose(30, 300)} password=notreal1", "xx", "b"),
        (31, prose(3, 200).replace(" ", "  "), "xx", "a"),
        (32, prose(32).replace(" ", "### "), "xx", "a"),
        (33, None, None, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path), tmp_path / "out").collect()
    filtered, deduplicated, redacted, mixed, _ = (
        read_parquet_records(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES
    )

    assert sorted(row["doc_id"] for row in filtered) == list(range(32))
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(31))
    texts = {row["doc_id"]: row["text"] for row in redacted}
    assert texts == {
        row[0]: row[1].replace("password=notreal1", "[REDACTED]") for row in rows[:31]
    }
    copies = Counter(row["doc_id"] for row in mixed)
    assert {copies[n] for n in range(24)} == {0, 1} and {
        copies[n] for n in range(24, 31)
    } == {2, 3}
    assert Counter(row.doc_id for row in result) == copies
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    assert all(
        row.ids == reference_tokenizer.encode(texts[row.doc_id]).ids for row in result
    )


EDGE_CASE_IDS = ["1", "1", "2", "3", "4", "5", "6", "7", "9", "None", "None"]
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": ["1", "1", "2", "6", "None"],
    "simhash_near_dedup": ["1", "3", "5", "6", "7", "9", "None"],
    "secret_scans": EDGE_CASE_IDS,
    "source_mixing": sorted(["1", "1", "2", "5", "7", "9", "None"] * 3 + ["6"]),
    "bpe_encoding": EDGE_CASE_IDS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_inputs(spark, name, stage):
    docs = edge_case_documents(spark)
    result_df = stage(spark, docs, "")
    assert (
        sorted(str(row.doc_id) for row in result_df.collect())
        == RETAINED_EDGE_CASE_IDS[name]
    )
    assert (
        name == "bpe_encoding"
        or result_df.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert stage(spark, docs.limit(0), "").collect() == []
