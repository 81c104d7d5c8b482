"""Toxicity of documents by their nearest labelled examples.

Examples and documents are TF-IDF vectors over words and the first four letters of
words, which find inflected forms: those that go with a label, and the most common
ones, which toxic and clean texts share. Common terms make up most of
any text, so the angle between two vectors shows how densely the telling ones stand, and a few
chance hits in a long text count for little. A document's score is the share of toxic ones among
its nearest examples by cosine, each vote weighted by closeness and by how many labelled documents the
example stands for, so scores are probabilities; the examples are the evidence.
The nearest are exact. The index keeps its postings in blocks of similar examples and, for each term, the
greatest weight in the block. From these follows the highest cosine that a block can hold, and
blocks that can't reach the nearest examples found so far are skipped. Many texts are looked up together, so
a block is read once for all of them that need it.

Words that don't go with a label stay out, except for the common ones. With every word of the
examples in the vectors the subject of a text decides, not its tone, and nearly no toxic text is found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.workers import releasing

#: Most labelled documents of either label that become examples.
EXAMPLES = 2_000
#: How strongly (chi squared) and how often telling terms must go with a label.
LEAST_CHI, LEAST_COUNT = 15.0, 5
#: Most common terms that are used whether they go with a label or not.
COMMON_TERMS = 100
NEIGHBOURS = 15
#: Examples in a block of the index, and blocks that are read before any is skipped.
BLOCK, FIRST_BLOCKS = 32, 8
#: Texts that are looked up in the index together.
TOGETHER = 256
PREFIX = 4
#: Votes of the average document that every score starts from.
PRIOR_VOTES = 0.5
TOXIC_FROM = 0.7
_WORD = re.compile(r"[^\W\d_]+")


def choose_terms(texts: list[str | None], toxic: np.ndarray) -> list[str]:
    """The terms whose presence goes most strongly with either label, then the most common others.

    Word starts end in ``~``.
    """
    counts = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        found = set(_WORD.findall((text or "").lower()))
        counts[int(label)].update(found | {word[:PREFIX] + "~" for word in found})
    n0, n1 = int((toxic == 0).sum()), int((toxic == 1).sum())
    telling, common = [], []
    for term, n in (counts[0] + counts[1]).items():
        if n >= LEAST_COUNT:
            a, b, rest = counts[1][term], counts[0][term], n * (n0 + n1 - n)
            chi = (n0 + n1) * (a * (n0 - b) - b * (n1 - a)) ** 2 / (rest * n0 * n1) if rest and n0 and n1 else 0.0
            if chi >= LEAST_CHI:
                telling.append((-chi, term))
            common.append((-n, term))
    return list(dict.fromkeys(term for _, term in sorted(telling) + sorted(common)[:COMMON_TERMS]))


class Terms:
    """The chosen terms, numbered."""

    def __init__(self, terms: list[str]):
        self.words = {term: k for k, term in enumerate(terms) if term[-1] != "~"}
        self.starts = {term[:-1]: k for k, term in enumerate(terms) if term[-1] == "~"}

    def of(self, text: str | None) -> dict[int, int]:
        """Numbers of the chosen terms that stand in a text, and how often each does."""
        found, words, starts = {}, self.words, self.starts
        for word, n in Counter(_WORD.findall((text or "").lower())).items():
            if word in words:
                found[words[word]] = n
            start = word[:PREFIX]
            if start in starts:
                found[starts[start]] = found.get(starts[start], 0) + n
        return found


class Examples:
    """Labelled examples in an inverted index of blocks with the greatest weight of every term."""

    def __init__(self, terms: list[str], idf: np.ndarray, names: list[int], texts: list[str | None],
                 toxic: np.ndarray, votes: np.ndarray):
        self.terms, self.idf = Terms(terms), idf
        self.names, self.toxic, self.votes = np.array(names, np.int64), toxic.astype(float), votes
        vectors = [self.vector(text) for text in texts]
        row = np.repeat(np.arange(len(texts)), [len(v[0]) for v in vectors])
        term = np.concatenate([*(v[0] for v in vectors), np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([*(v[1] for v in vectors), np.zeros(0)])
        heaviest = np.array([v[0][np.lexsort((v[0], -v[1]))[0]] if len(v[0]) else -1 for v in vectors], np.int64)
        self.order = np.lexsort((toxic, heaviest))
        place = np.argsort(self.order)[row]
        by = np.argsort(place, kind="stable")
        self.place, self.term, self.weight = place[by], term[by], weight[by]
        blocks = -(-len(texts) // BLOCK)
        self.start = np.searchsorted(self.place, np.arange(blocks + 1) * BLOCK)
        self.most = np.zeros((len(terms), blocks))
        np.maximum.at(self.most, (term, place // BLOCK), weight)
        total = self.votes.sum()
        self.average = float((self.toxic * self.votes).sum() / total) if total else 0.0
        plain = np.array([not len(v[0]) for v in vectors], bool)
        alike = self.votes[plain].sum()
        self.plain = float(((self.toxic * self.votes)[plain].sum() + PRIOR_VOTES * self.average) / (alike + PRIOR_VOTES))

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights, of length 1 together; terms of every document have none."""
        counts = self.terms.of(text)
        term, count = np.array(list(counts), np.int64), np.array(list(counts.values()), float)
        weight = count * self.idf[term]
        term, weight = term[weight > 0], weight[weight > 0]
        return term, weight / (np.sqrt((weight ** 2).sum()) or 1.0)

    def read(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Terms that stand in a block, and their weights (rows) in each of its examples (columns)."""
        postings = slice(self.start[block], self.start[block + 1])
        weights = np.zeros((len(self.most), BLOCK))
        weights[self.term[postings], self.place[postings] % BLOCK] = self.weight[postings]
        terms = np.flatnonzero(self.most[:, block])
        return terms, weights[terms]

    def nearest_to_each(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every vector, rows and cosines of the nearest examples that share a term, the nearest first.

        Ties go to the first row.
        """
        texts = np.zeros((len(vectors), len(self.most)))
        for text, (term, weight) in zip(texts, vectors):
            text[term] = weight
        bound = texts @ self.most
        cosines = np.zeros((len(vectors), bound.shape[1] * BLOCK))

        def compare(due: np.ndarray) -> None:
            for block in np.flatnonzero(due.any(axis=0)):
                some = np.flatnonzero(due[:, block])
                terms, weights = self.read(block)
                cosines[some, block * BLOCK:(block + 1) * BLOCK] = texts[np.ix_(some, terms)] @ weights

        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argsort(-bound, axis=1, kind="stable")[:, :FIRST_BLOCKS], True, axis=1)
        compare(first)
        reached = np.partition(cosines, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
        compare(~first & (bound >= reached - 1e-8))
        level = cosines.round(9)
        least = np.partition(level, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS, None]
        for found, near, cosine in zip((level >= least) & (cosines > 0), level, cosines):
            places = np.flatnonzero(found)
            places = places[np.lexsort((self.order[places], -near[places]))[:NEIGHBOURS]]
            yield self.order[places], cosine[places]

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the examples nearest to one vector."""
        return next(self.nearest_to_each([(term, weight)]))

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[int]]]:
        """Probability that each text is toxic, and the examples that say so."""
        vectors = map(self.vector, texts)
        while some := list(islice(vectors, TOGETHER)):
            nearest = self.nearest_to_each([vector for vector in some if len(vector[0])])
            for term, _ in some:
                if not len(term):
                    yield self.plain, []
                    continue
                rows, cosines = next(nearest)
                votes = cosines * self.votes[rows]
                score = (votes @ self.toxic[rows] + PRIOR_VOTES * self.average) / (votes.sum() + PRIOR_VOTES)
                yield float(score), self.names[rows].tolist()

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Probability that one text is toxic, and the examples that say so."""
        return next(self.scores([text]))


def _document_counts(docs: DataFrame, terms: list[str]) -> np.ndarray:
    """In how many of all documents each term stands."""
    known = docs.sparkSession.sparkContext.broadcast(Terms(terms))

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(known.value.of(text.as_py()).keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                         ["term", "n"])

    counts = np.zeros(len(terms))
    for row in docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return counts


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Broadcast:
    """Index examples from the labelled documents, at most ``EXAMPLES`` of either label.

    Only documents whose id, as text, has a CRC-32 that leaves 0 or 2 when divided by three
    are used; the others are held out to measure accuracy. How common a term is
    is counted over all documents.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    known = (labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
             .where("doc_id is not null and toxic in (0, 1) and crc32(cast(cast(doc_id as string) as binary)) % 3 != 1")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    sizes = {row.toxic: row.n for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    picked = [row for label in sizes
              for row in known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
              .join(docs, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    toxic = np.array([row.toxic for row in picked], np.int64)
    votes = np.array([max(1.0, sizes[label] / EXAMPLES) for label in toxic.tolist()])
    texts = [row.text for row in picked]
    terms = choose_terms(texts, toxic)
    n = docs.count()
    idf = np.log((n + 1) / (_document_counts(docs.select("text"), terms) + 1))
    return docs.sparkSession.sparkContext.broadcast(
        Examples(terms, idf, [row.doc_id for row in picked], texts, toxic, votes))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """How likely each document is toxic.

    Returns a row per row of ``docs``: ``doc_id``, ``held_out`` (its label, if any, was not learnt
    from), ``score`` from 0 to 1, ``predicted`` (1 from 0.7 on) and ``evidence``, the ids of the nearest
    examples. A text without any of the chosen terms, a null or an empty one too, scores as such
    examples do. Without labels every score is 0. Other columns are ignored.
    """
    examples = learn(docs, labels, id_col, text_col, label_col)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = zip(*examples.value.scores(text.as_py() for text in batch.column(1))) if batch.num_rows else ((), ())
            held = [doc is not None and crc32(str(doc).encode()) % 3 == 1 for doc in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(held, pa.bool_()), pa.array(scores, pa.float64()),
                 pa.array([int(s >= TOXIC_FROM) for s in scores], pa.int32()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "held_out", "score", "predicted", "evidence"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int, evidence array<long>")


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> DataFrame:
    """``docs``, with all its columns, less the documents predicted to be toxic."""
    examples = learn(docs, labels, id_col, text_col, label_col)

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = examples.value.scores(text.as_py() for text in batch.column(text_col))
            clean = [score < TOXIC_FROM for score, _ in scores]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
