"""Edge cases for all operators and stages: nulls, empty and long texts, duplicates, column collisions, empty input."""

import random
from functools import partial

import pytest

import corpus_pipeline
from riskloom.llm import fingerprints, jobs
from riskloom.llm.corpus import read_corpus_table
from riskloom.runtime import run_concurrently
from tests.llm.support import generate_words, table

RNG = random.Random(15)
REPEATED, NAMELESS, LONG, LEAKED, TWIN, OTHER_TWIN = (
    " ".join(generate_words(RNG, n)) for n in (70, 70, 60_000, 30, 60, 60)
)
ROWS = [
    (1, REPEATED, "a"),
    (1, REPEATED, "a"),
    (2, REPEATED, None),
    (None, NAMELESS, "a"),
    (3, None, "b"),
    (4, "", "b"),
    (5, " \n\t", None),
    (-6, LONG, "a"),
    (7, LEAKED, "b"),
    (8, TWIN, "b"),
    (8, OTHER_TWIN, "b"),
]
LABELS = [(-6, 1, 0), (-6, 1, 0), (1, None, None), (None, 1, 1), (3, 1, 1), (99, 0, 1)]
CONFLICTING_COLUMNS = "doc_key doc node bucket size copies kept epoch words label score place gone".split()


def read_documents(spark, folder):
    return read_corpus_table(spark, folder, "documents")


def staged(stage, spark, folder):
    return stage(spark, read_documents(spark, folder), folder)


def sketched(spark, folder):
    return fingerprints.sketch_documents(read_documents(spark, folder)).selectExpr(
        "doc_key.doc_id", "sketch"
    )


JOBS = {
    "quality": jobs.quality_resampling,
    "rules": jobs.quality_verdicts,
    "leaks": jobs.benchmark_contamination,
    "mix": jobs.source_mix,
    "surrogates": jobs.personal_data_surrogates,
    "groups": jobs.near_duplicate_components,
    "sketches": sketched,
    "passages": jobs.repeated_passage_removal,
    "lines": jobs.line_deduplication,
    "toxicity": jobs.toxicity_scores,
    **{name: partial(staged, stage) for name, stage in corpus_pipeline.STAGES},
}


def run_all_jobs(spark, folder, rows, labels, **extra_jobs):
    docs = table(spark, rows, "doc_id long, text string, source string")
    docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    ).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    benchmark_items = [(None, LEAKED), (None, LEAKED), (1, None), (2, "")]
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    tasks = {
        name: lambda job=job: job(spark, str(folder)).collect()
        for name, job in (extra_jobs | JOBS).items()
    }
    return run_concurrently(spark, tasks)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return run_all_jobs(
        spark, tmp_path_factory.mktemp("odd"), ROWS, LABELS, whole=corpus_pipeline.run
    )


def sorted_doc_ids(rows, predicate=lambda row: True):
    return sorted(
        (row.doc_id for row in rows if predicate(row)),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_all_jobs(spark, tmp_path, [], [], whole=corpus_pipeline.run) == {
        name: [] for name in ["whole", *JOBS]
    }


def test_jobs_return_one_result_per_row_or_document(odd):
    row_level_jobs = (
        "rules",
        "leaks",
        "surrogates",
        "groups",
        "sketches",
        "passages",
        "lines",
    )
    assert {len(odd[name]) for name in row_level_jobs} == {11}
    assert {len(odd[name]) for name in ("quality", "mix", "toxicity")} == {10}


def test_edge_case_results_match_documented_behavior(odd):
    assert sorted_doc_ids(odd["quality"], lambda row: not row.kept) == [3, 4, 5]
    assert sorted_doc_ids(odd["rules"], lambda row: not row.kept) == [3, 4, 5, 7]
    assert sorted_doc_ids(odd["leaks"], lambda row: row.contaminated) == [7]
    assert sorted_doc_ids(odd["mix"], lambda row: row.size == 0 == row.taken) == [
        3,
        4,
        5,
    ]
    assert sorted_doc_ids(odd["mix"], lambda row: row.size == 140) == [1]
    assert sorted(row.text for row in odd["surrogates"]) == sorted(
        text or "" for _, text, _ in ROWS
    )
    assert sorted_doc_ids(odd["groups"], lambda row: not row.kept) == [2]
    assert sorted_doc_ids(odd["sketches"], lambda row: not row.sketch) == [3, 4, 5]
    assert (
        sorted_doc_ids(odd["passages"], lambda row: row.n_removed)
        == sorted_doc_ids(odd["lines"], lambda row: row.n_exact_lines)
        == [2]
    )
    assert all(
        0 <= row.score <= 1 and row.held_out is not None for row in odd["toxicity"]
    )


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        ("quality_classifier", {3, 4, 5}),
        ("line_dedup", {2}),
        ("minhash_near_dedup", {2}),
        ("benchmark_decontamination", {7}),
    ],
)
def test_filter_stage_leaves_retained_rows_unchanged(odd, stage, gone):
    expected = [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS))
        for row in ROWS
        if row[0] not in gone
    ]
    assert sorted(map(tuple, odd[stage]), key=repr) == sorted(expected, key=repr)


def test_source_mixing_stage_matches_mix_plan(odd):
    assert sum(len(row.text.split()) for row in odd["source_mixing"]) == sum(
        row.taken for row in odd["mix"]
    )
    assert {(row.copies, row.epoch) for row in odd["source_mixing"]} == {
        ("mine", 1),
        ("mine", 2),
    }


def test_full_pipeline_keeps_documents_that_pass_every_stage(odd):
    assert {row.doc_id for row in odd["whole"]} == {1, None, -6, 8}


def test_results_are_unchanged_with_broadcast_disabled(spark, odd, setting, tmp_path):
    setting("spark.riskloom.broadcastBytes", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    for name, rows in run_all_jobs(spark, tmp_path, ROWS, LABELS).items():
        assert sorted(map(repr, rows)) == sorted(map(repr, odd[name])), name
