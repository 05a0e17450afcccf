"""Each stage of the corpus pipeline, and a whole run, on small documents made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "This line stands in many documents and is long enough to count."


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices([f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)], k=n))


@pytest.fixture
def base(spark, tmp_path):
    item = [(1, prose("item", 30))]
    spark.createDataFrame(item, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", None if text is None else len(text)) for i, text, lang in rows], SCHEMA)


def texts(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_language_stage_drops_texts_without_letters(spark, base):
    rows = [(1, prose(1), "xx"), (2, prose(2), None), (3, "❤️", "xx"), (4, None, "xx"), (5, "", None), (6, "12 !", None)]
    found = corpus_pipeline.known_language(spark, table(spark, rows), base)
    assert {(r.doc_id, r.lang) for r in found.collect()} == {(1, "xx"), (2, "xx")}


def test_line_stage_keeps_a_common_line_once(spark, base):
    rows = [(i, f"own {i}\n{COMMON}", "xx") for i in range(6)] + [(9, None, None)]
    found = corpus_pipeline.unique_lines(spark, table(spark, rows), base)
    assert texts(found) == sorted([(i, f"own {i}") for i in range(5)] + [(5, f"own 5\n{COMMON}"), (9, None)], key=str)
    assert {r.n_chars for r in found.where("doc_id < 5").collect()} == {5}


def test_duplicate_stage_keeps_one_of_each_group_and_repeated_rows_once(spark, base):
    near = prose(1, 200)
    rows = [(4, near, "a"), (2, near + " end", "a"), (7, prose(3), "a"), (7, prose(3), "a"), (8, "", "a"), (9, None, "a"), (None, prose(5), "a")]
    found = corpus_pipeline.one_of_each_group(spark, table(spark, rows), base)
    assert texts(found) == sorted([(2, near + " end"), (7, prose(3)), (8, ""), (9, None), (None, prose(5))], key=str)


def test_benchmark_stage_drops_documents_with_a_passage(spark, base):
    passage = " ".join(prose("item", 30).split()[5:17])
    rows = [(1, f"{prose(1)} {passage} {prose(2)}", None), (2, prose(3), None), (3, None, None)]
    assert texts(corpus_pipeline.clean_of_benchmarks(spark, table(spark, rows), base)) == [(2, prose(3)), (3, None)]


def test_a_run_leaves_only_its_result(spark, base, ranks):
    rows = [(i, f"{prose(i)}\n{COMMON}", "xx") for i in range(8)] + [(8, prose(0) + "\n" + COMMON, "xx"), (9, "?", "xx")]
    table(spark, rows).write.parquet(f"{base}/documents.parquet")
    found = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in found} == set(range(8)) and all(r.decodes and r.n_tokens == len(r.token_ids) for r in found)
    working = spark.conf.get("spark.checkpoint.dir") + "/decadal/working"
    left = [folder for folder in os.listdir(working) if folder.startswith(("language", "lines", "benchmarks"))]
    assert not left
