"""Corpus operators on text that many documents share and on endless repetition."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pedalytics.llm import token_files
from pedalytics.llm.contamination import without_benchmark_items
from pedalytics.llm.near_duplicates import near_duplicates
from pedalytics.llm.repeated_text import _Sample, remove_repeated_text, without_repeated_text
from tests.llm.test_operators import DOCS, prose, removed, shingle_set


def two_passages() -> list[tuple]:
    """Invented texts that quote two long passages in turn; every seventh is copied with a change."""
    one, two, r, texts = prose(1, 90), prose(2, 60), random.Random(6), []
    for k in range(70):
        own = prose(2000 + k, r.randint(15, 50))
        texts.append([*one, *own, *two] if k % 2 else [*two, *own, *one])
        if k % 7 == 0:
            texts.append([*texts[-1][:-2], "changed"])
    return [(k * 5 % 83, " ".join(t), "en", 1, "b", "k") for k, t in enumerate(texts)]


def test_documents_that_share_two_passages(spark):
    rows = two_passages()
    sets = {doc: shingle_set(text) for doc, text, *_ in rows}
    near = {b: [a for a in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])] for b in sets}
    least = {b: b for b in sets}
    for _ in sets:
        least = {b: min(least[a] for a in near[b]) for b in sets}
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4)).collect()}
    assert got == least and len(set(least.values())) < len(sets)


def test_a_long_run_of_one_character_is_one_place():
    data = np.frombuffer(b"=" * 100_000 + b"-=" * 5_000, np.uint8)
    sample = _Sample(data, np.array([0, len(data)]))
    assert len(sample.first) < 60 and sample.last[-1] == len(data) - 50


@pytest.mark.parametrize("line", ["=" * 3000, "-=" * 1500, "= " * 20 + "=" * 400])
def test_repeated_lines_of_few_characters(spark, line):
    # Made-up documents, not real ones.
    texts = [line, "a" * 60 + line[:700], line[5:90], "b" + line[:49], "b" + line[:50] + "c", "=" * 51, None, ""]
    rows = [(k, text, "en", 1, "b", "k") for k, text in enumerate(texts)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_text(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert got == removed(rows)


def test_column_names_of_documents_are_free(spark):
    # Made-up text.
    schema = "_in long, text string, _version string, _stretches int, doc_id int"
    docs = spark.createDataFrame([(1, "x" * 60, "a", 1, 9), (2, "x" * 60 + "y", "b", 2, 8), (None, "x" * 60, "c", 3, 7)], schema)
    cut = without_repeated_text(docs, id_col="_in")
    assert cut.columns == docs.columns
    assert {tuple(r) for r in cut.collect()} == {(1, "x" * 60, "a", 1, 9), (2, "y", "b", 2, 8), (None, "x" * 60, "c", 3, 7)}


def test_token_folders_lie_where_spark_looks(spark, tmp_path):
    assert token_files.location(spark, str(tmp_path)) == f"file://{tmp_path}"
    assert token_files.location(spark, f"file:{tmp_path}") == f"file://{tmp_path}"


def test_token_folders_on_object_stores(spark, monkeypatch):
    class Store:
        def makeQualified(self, path):
            return path

    class Path(str):
        toString = str.__str__

    monkeypatch.setattr(token_files, "file_system", lambda spark, folder: (Store(), Path(folder)))
    assert token_files.location(spark, "s3a://bucket/tokens") == "s3://bucket/tokens"


def test_a_name_on_the_benchmark_deletes_no_document(spark):
    # Made-up items and documents.
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "one two three four five")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Paris is a town"), (2, "x one two three four five y"), (3, None), (4, "PARIS")], "doc_id long, text string")
    assert {r.doc_id for r in without_benchmark_items(docs, benchmark).collect()} == {1, 3}
