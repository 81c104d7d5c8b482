"""Campaign documents: every email in exactly one chunk, sorted, counted.

All email rows are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

from pedalytics.operators import campaigns as C

EMAIL_SCHEMA = "to string, customerName string, favoriteCategory string, subject string, body string"


def emails(spark, n: int):
    rows = [(f"c{i % 37}@shop.example.invalid", f"Cliente {i}", "Road Bikes", "Hola", f"cuerpo {i}")
            for i in range(n)]
    # Odd rows: a repeated email, a null address and a null name.
    rows += rows[:1] + [(None, "Sin correo", "Helmets", "Hola", "x"),
                        ("z@shop.example.invalid", None, None, None, None)]
    return spark.createDataFrame(rows, EMAIL_SCHEMA)


@pytest.mark.parametrize("chunks", [1, 3, 7])
def test_each_email_lands_in_one_sorted_chunk(spark, chunks):
    src = emails(spark, 200)
    docs = C.campaign_document(src, "Campaña", "2026-02-01T00:00:00Z", chunks).collect()
    assert [d.chunk for d in sorted(docs, key=lambda d: d.chunk)] == list(range(1, chunks + 1))
    got = Counter(tuple(e) for d in docs for e in d.emails)
    assert got == Counter(tuple(r) for r in src.collect())
    for d in docs:
        assert d.totalEmails == len(d.emails)
        keys = [((e.to is not None, e.to), (e.customerName is not None, e.customerName))
                for e in d.emails]
        assert keys == sorted(keys)  # nulls first, as Spark sorts ascending
        assert d.campaign == "Campaña" and d.generatedAt == "2026-02-01T00:00:00Z"


def test_chunks_are_sized_from_the_email_count(spark):
    src = emails(spark, 200)  # 203 rows with the odd ones
    assert C.chunks_for(src, 1000) == 1
    assert C.chunks_for(src, 100) == 3
    assert C.chunks_for(src, 203) == 1
    assert C.chunks_for(spark.createDataFrame([], EMAIL_SCHEMA), 50) == 1
    with pytest.raises(ValueError):
        C.chunks_for(src, 0)


def test_empty_campaign_still_lists_its_chunks(spark):
    empty = spark.createDataFrame([], EMAIL_SCHEMA)
    docs = C.campaign_document(empty, "c", "t", 2).collect()
    assert sorted((d.chunk, d.totalEmails, len(d.emails)) for d in docs) == [(1, 0, 0), (2, 0, 0)]


def test_written_documents_round_trip_every_campaign_email(spark, data_dir):
    from pedalytics.plans import segments as ps

    root = f"{data_dir}/sf0.001"
    docs = ps.campaign_document_job(spark, root).collect()
    emails = ps.campaign_emails_job(spark, root).collect()
    assert len(docs) == C.chunks_for(ps.campaign_emails_job(spark, root), ps.EMAILS_PER_DOCUMENT)
    assert sum(d.totalEmails for d in docs) == len(emails)
    got = Counter(tuple(e) for d in docs for e in d.emails)
    assert got == Counter(tuple(r[f] for f in C.EMAIL_FIELDS) for r in emails)
