"""Main text of web pages by a recurrent network that labels every block.

A page is read as the sequence of its blocks of text, each with the path of
elements around it. Elements with their classes, and words, are hashed into two
vectors. A bidirectional LSTM, written in numpy, reads the whole sequence both ways and gives each
block the probability that it belongs to the article.

The network is trained here, on a bounded sample of pages whose markup says
which part is the article. Invented blocks of kinds that this sample may lack, such as
comments, forms and notices, are put between the real ones, and the telling
elements are hidden in a part of the pages, so that order, words and neighbours count too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.hashing import utf8, words

#: Pages that the network learns from.
TRAINING_PAGES = 300
EPOCHS, BATCH, HIDDEN, RATE = 10, 12, 16, 0.01
PATH_SIZE, WORD_SIZE = 96, 32
SIZE = PATH_SIZE + WORD_SIZE + 2
ARTICLE = {"article", "main"}
#: Elements and class words of what surrounds or interrupts an article.
AROUND = {"ad", "ads", "advert", "advertisement", "aside", "banner", "breadcrumb", "button", "comment", "comments", "cookie",
          "consent", "disqus", "footer", "form", "header", "menu", "nav", "navigation", "newsletter", "notice", "popup", "promo",
          "related", "replies", "share", "sidebar", "social", "sponsored", "subscribe", "widget"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
#: Elements that end where the next of their kind starts.
UNCLOSED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"'<]++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>"
    r"|<[!?/][^>]*>?|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]


@lru_cache(maxsize=10_000)
def _element(tag: str, attributes: str) -> str:
    """An element's tag and the words of its class, id and role."""
    names = (word for found in _NAMES.findall(attributes) for word in _WORDS.findall("".join(found).lower()))
    return " ".join([tag, *names])


def blocks(page: str | None) -> list[Block]:
    """A page's blocks of text in order, without scripts, styles and other raw text."""
    found, parts, path = [], [], []

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, tuple(path)))
        parts.clear()

    for token in _TOKEN.finditer(page or ""):
        text, tag = token["text"], token["tag"]
        if text:
            parts.append(text)
        elif tag:
            tag = tag.lower()
            if tag == "br":
                parts.append(" ")
            if tag in INLINE or tag == "br":
                continue
            close()
            if token["end"]:
                for k in range(len(path) - 1, -1, -1):
                    if path[k].split(" ", 1)[0] == tag:
                        del path[k:]
                        break
            elif tag not in VOID:
                if tag in UNCLOSED and path and path[-1].split(" ", 1)[0] == tag:
                    path.pop()
                path.append(_element(tag, token["attributes"]))
    close()
    return found


def _marked(path: tuple[str, ...]) -> bool:
    """Whether a page's own markup says that a block under ``path`` belongs to the article."""
    names = {word for element in path for word in element.split(" ")}
    return bool(names & ARTICLE) and not names & AROUND


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, np.float32)
    for element in path:
        for name in element.split(" "):
            vector[crc32(name.encode()) % PATH_SIZE] = 1
    return vector


def vectors(sequence: list[Block]) -> np.ndarray:
    """One row for each block: its path, its words and its length."""
    out = np.zeros((len(sequence), SIZE), np.float32)
    data, bounds = utf8(pa.array([block.text for block in sequence], pa.string()))
    text, word = words(data, bounds - bounds[0])
    counts = np.bincount(text * WORD_SIZE + (word >> np.uint64(40)).astype(np.int64) % WORD_SIZE, minlength=len(sequence) * WORD_SIZE)
    out[:, PATH_SIZE:-2] = np.sqrt(counts.reshape(len(sequence), WORD_SIZE)) / 4
    out[:, -2] = np.log1p(np.diff(bounds)) / 8
    out[:, -1] = 1
    for k, block in enumerate(sequence):
        out[k, :PATH_SIZE] = _path_vector(block.path)
    return out


#: Starts a cell off remembering.
_OPEN = np.repeat(np.array([1, 0, 0], np.float32), HIDDEN)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """A bidirectional LSTM with one output for each step.

    Sequences of a batch stand side by side, padded at their ends; the way back reads
    each from its own last block, so padding always comes after what counts.
    """

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.weights = {}
        for way in ("there", "back"):
            self.weights[f"{way} in"] = random.normal(0, 0.1, (SIZE, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{way} state"] = random.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        self.weights["out"] = random.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        steps, n, _ = x.shape
        given, state = x @ self.weights[f"{way} in"], self.weights[f"{way} state"]
        h, c, outs, seen = np.zeros((n, HIDDEN), np.float32), np.zeros((n, HIDDEN), np.float32), np.empty((steps, n, HIDDEN), np.float32), []
        for t in range(steps):
            gates = given[t] + h @ state
            keep, write, show = np.split(_sigmoid(gates[:, :3 * HIDDEN] + _OPEN), 3, 1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            seen.append((h, c, keep, write, show, new))
            c = keep * c + write * new
            h = outs[t] = show * np.tanh(c)
        return outs, seen

    def _learn(self, x: np.ndarray, way: str, seen: list, d_outs: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one way's weights, from those of its outputs."""
        state = self.weights[f"{way} state"]
        d_gates, d_state = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(state)
        d_h, d_c = np.zeros_like(d_outs[0]), np.zeros_like(d_outs[0])
        for t in range(len(x) - 1, -1, -1):
            h, c, keep, write, show, new = seen[t]
            bent = np.tanh(keep * c + write * new)
            d_h = d_h + d_outs[t]
            d_c = d_c + d_h * show * (1 - bent ** 2)
            d_gates[t] = np.concatenate([d_c * c * keep * (1 - keep), d_c * new * write * (1 - write),
                                         d_h * bent * show * (1 - show), d_c * write * (1 - new ** 2)], 1)
            d_state += h.T @ d_gates[t]
            d_h, d_c = d_gates[t] @ state.T, d_c * keep
        return {f"{way} in": np.tensordot(x, d_gates, ((0, 1), (0, 1))), f"{way} state": d_state}

    @staticmethod
    def _batch(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Padded input, the order in which the way back reads it, and which steps count."""
        lengths = np.array([len(s) for s in sequences])
        steps = np.arange(lengths.max())[:, None]
        x = np.zeros((len(steps), len(sequences), SIZE), np.float32)
        for k, sequence in enumerate(sequences):
            x[:len(sequence), k] = sequence
        return x, np.where(steps < lengths, lengths - 1 - steps, steps), steps < lengths

    def _forward(self, x: np.ndarray, turn: np.ndarray) -> tuple:
        columns = np.arange(x.shape[1])
        there, seen_there = self._read(x, "there")
        back, seen_back = self._read(x[turn, columns], "back")
        both = np.concatenate([there, back[turn, columns], np.ones((*x.shape[:2], 1), np.float32)], 2)
        return _sigmoid(both @ self.weights["out"]), both, seen_there, seen_back

    def predict(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """For every sequence, which of its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(sequences)
        order = sorted((k for k in range(len(sequences)) if len(sequences[k])), key=lambda k: len(sequences[k]))
        for at in range(0, len(order), 256):
            part = order[at:at + 256]
            x, turn, counts = self._batch([sequences[k] for k in part])
            chosen = self._forward(x, turn)[0] > 0.5
            for column, k in enumerate(part):
                out[k] = chosen[counts[:, column], column]
        return out

    def train(self, sequences: list[np.ndarray], labels: list[np.ndarray], seed: int = 6) -> None:
        """Fit the weights with Adam to whether each block belongs to the article."""
        random, step = np.random.default_rng(seed), 0
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        order = np.argsort([len(s) for s in sequences], kind="stable")  # pages of like length waste no padding
        parts = [order[at:at + BATCH] for at in range(0, len(order), BATCH)]
        for _ in range(EPOCHS):
            for part in (parts[k] for k in random.permutation(len(parts))):
                x, turn, counts = self._batch([sequences[k] for k in part])
                wanted = np.zeros(counts.shape, np.float32)
                for column, k in enumerate(part):
                    wanted[:len(labels[k]), column] = labels[k]
                said, both, seen_there, seen_back = self._forward(x, turn)
                error = ((said - wanted) * counts / counts.sum()).astype(np.float32)
                d_both = error[..., None] * self.weights["out"]
                columns = np.arange(x.shape[1])
                slopes = {"out": np.tensordot(error, both, ((0, 1), (0, 1))),
                          **self._learn(x, "there", seen_there, d_both[..., :HIDDEN]),
                          **self._learn(x[turn, columns], "back", seen_back, d_both[turn, columns, HIDDEN:2 * HIDDEN])}
                step += 1
                for name, slope in slopes.items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.01 * (slope ** 2 - second)
                    self.weights[name] -= RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)


def _varied(sequence: list[Block], texts: list[str], random: np.random.Generator) -> list[Block]:
    """A training page with invented blocks from around articles put between its own."""
    kinds = sorted(AROUND)
    out = []
    for block in sequence:
        if random.random() < 0.15:
            kind = kinds[random.integers(len(kinds))]
            inner = block.path[:random.integers(len(block.path) + 1)]
            element = kind if kind in ("aside", "footer", "form", "header", "nav") else f"{('div', 'section')[random.integers(2)]} {kind}"
            for _ in range(random.integers(1, 4)):
                out.append(Block(texts[random.integers(len(texts))], (*inner, element, *("p",) * int(random.integers(2)))))
        out.append(block)
    return out


def learn(pages: list[str | None]) -> Network:
    """A network trained on those pages whose markup names an article."""
    random, network = np.random.default_rng(7), Network()
    read = [page for page in map(blocks, pages) if any(_marked(block.path) for block in page)]
    texts = [block.text for page in read for block in page]
    sequences, labels = [], []
    for page in read:
        page = _varied(page, texts, random)
        inputs = vectors(page)
        if random.random() < 0.2:
            for name in ARTICLE:
                inputs[:, crc32(name.encode()) % PATH_SIZE] = 0
        sequences.append(inputs)
        labels.append(np.array([_marked(block.path) for block in page], np.float32))
    if sequences:
        network.train(sequences, labels)
    return network


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page, without what surrounds it.

    Returns a row per row of ``pages``: ``page_id``, ``url``, ``text`` (the article's blocks joined by spaces, with character
    references decoded and white space made single) and ``n_chars``. A null or empty page has an empty text. The
    network learns from the ``TRAINING_PAGES`` pages whose ids hash lowest; if none of them has an article marked,
    every text is a guess of untrained weights. Other columns are ignored.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    chosen = (pages.select("page_id").where("html is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES))
    sample = pages.join(F.broadcast(chosen), "page_id").select("html").limit(2 * TRAINING_PAGES).collect()
    network = pages.sparkSession.sparkContext.broadcast(learn(sorted(row.html or "" for row in sample)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                read = [blocks(page.as_py()) for page in part.column("html")]
                every = vectors([block for page in read for block in page])
                ends = np.cumsum([len(page) for page in read])
                chosen = network.value.predict(np.split(every, ends[:-1]))
                texts = [" ".join(block.text for block, keep in zip(page, own) if keep) for page, own in zip(read, chosen)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
