"""Tests for the jobs against their reference SQL and for the end-to-end pipeline, using the sample tables."""

import random
from html.parser import HTMLParser

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from riskloom.definitions import get_sql_definition
from riskloom.llm import jobs
from tests.llm.support import make_corpus, generate_words, table
from tests.support import assert_same_rows, to_pandas

TEXT_TAGS = {"h1", "h2", "h3", "p"}


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_components, jobs.repeated_passage_removal]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_sql_definition(job.__name__)).df()
    assert_same_rows(job(spark, sample_dir), expected, ["doc_id"])


def test_resampling_keeps_configured_fraction_and_excludes_low_quality_documents(
    spark, sample_dir
):
    result = to_pandas(jobs.quality_resampling(spark, sample_dir))
    sample = result[result.kept]
    assert len(sample) == len(result) * jobs.SAMPLE_PERCENT // 100
    assert sample.sampling_key.min() > result[~result.kept].sampling_key.max()
    assert set(
        sample.merge(pd.read_parquet(f"{sample_dir}/labels.parquet")).quality
    ) == {1}


class ArticleParser(HTMLParser):
    """Extract the headings and paragraphs from a well-formed page's article element."""

    def __init__(self, html):
        super().__init__()
        self.blocks, self.open = [], set()
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.open.add(tag)
        if tag in TEXT_TAGS:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.open.discard(tag)

    def handle_data(self, data):
        if "article" in self.open and self.open & TEXT_TAGS:
            self.blocks[-1] += data

    def text(self):
        return "\n".join(
            " ".join(block.split()) for block in self.blocks if block.strip()
        )


def test_main_text_matches_reference_parser(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    expected = {
        page.page_id: ArticleParser(page.html).text() for page in pages.itertuples()
    }
    assert (
        dict(jobs.page_main_text(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )


def test_pipeline_output_is_filtered_deduplicated_and_decontaminated(spark, sample_dir):
    table_names = ("documents", "labels", "benchmark")
    docs, labels, items = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet") for name in table_names
    )
    mix = to_pandas(corpus_pipeline.run(spark, sample_dir))
    assert list(mix) == [*docs, "epoch"] and set(mix.epoch) == {1, 2}

    first_epoch = mix[mix.epoch == 1]
    assert (
        len(first_epoch) > 0.6 * len(docs)
        and (first_epoch.n_chars == first_epoch.text.str.len()).all()
    )
    assert set(first_epoch.merge(labels).quality) == {1}
    assert first_epoch.text.str.split("\n").explode().is_unique
    assert not any(item in text for item in items.text for text in first_epoch.text)


def test_line_removal_does_not_mask_duplicates_or_contamination_downstream(
    spark, tmp_path
):
    rng = random.Random(16)

    def make_lines(*lengths):
        return [" ".join(generate_words(rng, length)) for length in lengths]

    item = make_lines(7, 9, 9, 9, 9, 7)
    article = make_lines(*[20] * 9)
    rejected = make_lines(*[20] * 9)
    texts = [[line, *make_lines(30)] for line in item[1:5]]
    texts += [
        [*make_lines(30), *item],
        article,
        [*article, *make_lines(8)],
        rejected,
        *([*rejected, *make_lines(8)] for _ in "ab"),
    ]
    docs = make_corpus(spark, map("\n".join, texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, "\n".join(item))], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs, remaining_ids = docs.where("doc_id <> 7"), []
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, tmp_path)
        remaining_ids.append(sorted(row.doc_id for row in docs.collect())[4:])
    assert remaining_ids == [[4, 5, 6, 8, 9], [4, 5, 8], [5, 8]]
