"""Memory that corpus operators take in Python workers, and what they leave behind."""

from __future__ import annotations

import os

import pyarrow as pa

from pedalytics.llm.near_duplicates import _sets, _signatures
from pedalytics.llm.tokens import default_tokenizer, encoder
from pedalytics.llm.workers import releasing
from tests.llm.test_operators import prose, shingle_set


def resident_mb() -> float:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_freed_memory_goes_back_at_the_end_of_a_task():
    pinned = []

    @releasing
    def run(batches):
        for batch in batches:
            values = [bytes(2000) for _ in range(60_000)]
            pinned.append(bytes(2000))  # keeps the heap from shrinking by itself
            del values
            yield batch

    before = resident_mb()
    assert len(list(run([pa.record_batch({"a": [1]})]))) == 1
    assert resident_mb() - before < 60


def test_shingle_sets_leave_in_small_batches():
    # Invented words.
    texts = [" ".join(prose(k, 300)) for k in range(1500)] + [None, ""]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    for run, size in ((_sets, "size"), (_signatures, "n_shingles")):
        parts = list(run([batch]))
        assert len(parts) > 1 and max(part.nbytes for part in parts) < 8 << 20
        table = pa.Table.from_batches(parts)
        assert table.column("doc_id").to_pylist() == list(range(len(texts)))
        assert table.column(size).to_pylist() == [len(shingle_set(text)) for text in texts]


def test_remembered_words_stay_few():
    own = encoder(default_tokenizer())
    words = [f"w{k}" for k in range(210_000)]  # invented
    ids = own.ids(" ".join(words))
    assert len(own) <= 200_000
    assert own.ids(" ".join(words)) == ids
