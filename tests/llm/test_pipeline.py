"""End-to-end pipeline tests. The low-quality, toxic and benchmark texts are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordermart.llm.frames import scratch_tables
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    TextGenerator,
    documents,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, sort_rows, collect_tuples

TEXT_GENERATOR = TextGenerator(1)
BENCHMARK_ITEM = TEXT_GENERATOR.text(3)
CLEAN_TEXTS = [TEXT_GENERATOR.text(12) for _ in range(150)]
TOXIC_TEXTS = [
    f"{TEXT_GENERATOR.text(6)} Ka nitwit lo. {TEXT_GENERATOR.text(6)}"
    for _ in range(30)
]
LOW_QUALITY_TEXTS = [
    " ".join(f"{word}$$$" for word in TEXT_GENERATOR.words(100)) for _ in range(5)
]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], CLEAN_TEXTS[0], f"{CLEAN_TEXTS[1]} Ka lo."]
CONTAMINATED_TEXTS = [
    f"{TEXT_GENERATOR.text(5)} {BENCHMARK_ITEM} {TEXT_GENERATOR.text(5)}"
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_TEXTS
        + TOXIC_TEXTS
        + LOW_QUALITY_TEXTS
        + DUPLICATE_TEXTS
        + CONTAMINATED_TEXTS
    )
    labels = [
        (n, text not in LOW_QUALITY_TEXTS, text in TOXIC_TEXTS)
        for n, text in enumerate(texts)
        if n % 4
    ]
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(n, text, "xa") for n, text in enumerate(texts)],
        ),
        "labels": (
            "doc_id LONG, quality INT, toxic INT",
            [tuple(map(int, row)) for row in labels],
        ),
        "benchmark": ("item_id LONG, text STRING", [(1, BENCHMARK_ITEM)]),
    }
    for name, (ddl, rows) in tables.items():
        pq.write_table(make_arrow_table(ddl, rows), root / f"{name}.parquet")
    return str(root)


def test_encodes_exactly_the_clean_documents(spark, folder):
    encoded = collect_tuples(corpus_pipeline.run(spark, folder), "doc_id", "token_ids")
    assert sorted(doc_id for doc_id, token_ids in encoded if token_ids) == list(
        range(len(CLEAN_TEXTS))
    )


def test_each_stage_drops_expected_edge_case_rows(spark, folder):
    valid_rows = [
        (1, CLEAN_TEXTS[0], None),
        (None, CLEAN_TEXTS[2], "xa"),
        (2, TEXT_GENERATOR.text(10_000), "xa"),
    ]
    dropped_by_stage = [
        [(3, None, None), (4, "", "xa"), (None, LOW_QUALITY_TEXTS[0], "xa")],
        [(5, TOXIC_TEXTS[0], "xa")],
        [valid_rows[0], (6, CLEAN_TEXTS[0], "xa")],
        [(7, CONTAMINATED_TEXTS[0], "xa")],
    ]
    docs = with_conflicting_columns(documents(spark, sum(dropped_by_stage, valid_rows)))
    columns = docs.columns
    with scratch_tables(spark) as materialize:
        for stages_run, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
            docs = materialize(stage(spark, docs, folder))
            assert docs.columns == columns
            remaining_rows = collect_tuples(docs, "doc_id", "text", "lang")
            assert sort_rows(remaining_rows) == sort_rows(
                sum(dropped_by_stage[stages_run:], valid_rows)
            )
        assert corpus_pipeline.tokenize(spark, docs, folder).count() == len(valid_rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, folder, name):
    assert (
        collect_tuples(
            dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), folder)
        )
        == []
    )
