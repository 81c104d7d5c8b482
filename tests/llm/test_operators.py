"""Corpus operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import main_text, packing, quality, token_files, tokens, toxicity, url_filter, warc
from pedalytics.llm.components import components
from pedalytics.llm.contamination import Items, find_benchmark_items, without_benchmark_items
from pedalytics.llm.near_duplicates import near_duplicates
from pedalytics.llm.repeated_text import remove_repeated_text, without_repeated_text
from pedalytics.llm.tokens import default_tokenizer, encoder

DOCS = "doc_id long, text string, lang string, n_words int, bucket string, keys string"


def prose(seed: int, n: int) -> list[str]:
    """Invented words in random order."""
    r = random.Random(seed)
    return ["".join(r.choice(["ba", "de", "li", "mo", "ru", "ña", "tion"]) for _ in range(r.randint(1, 4))) for _ in range(n)]


def corpus() -> list[tuple]:
    texts, r = [], random.Random(3)
    passage = " ".join(prose(99, 60))
    for k in range(12):
        words = prose(k, 150)
        texts.append(" ".join(words))
        near = list(words)
        near[r.randrange(150)] = "changed"
        texts.append(" ".join(near).title())
        texts.append(" ".join([*words[:50], passage, *words[50:60], "\n", f"end{k}."]))
    texts += [texts[0]] * 4 + ["", None, " \n\t", "one two", "one two", "One  TWO", "x" * 49, "x" * 50, "x" * 120, "x" * 120]
    return [(k * 3 % 101, t, "en", 1, "b", "k") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def crowd() -> list[tuple]:
    """Texts that quote one long passage: some nearly alike, most not quite, a few alike in their own part too."""
    passage, r, texts = prose(98, 150), random.Random(5), []
    for k in range(60):
        own = prose(1000 + k, r.randint(10, 50))
        texts.append([*own, *passage])
        if k % 6 == 0:
            texts += [[*own, *passage[:140 - k]], [*own[:-3], "other", *passage, "end"]]
    texts.append(passage[:130])
    return [(k * 7 % 97, " ".join(t), "en", 1, "b", "k") for k, t in enumerate(texts)]


@pytest.mark.parametrize("rows", [corpus(), crowd()], ids=["mixed", "crowd"])
def test_near_duplicates_equal_brute_force(spark, nothing, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    sets = {doc: shingle_set(text) for doc, text, *_ in rows}
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in got.items()} == {
        d: (len(sets[d]), find(d), find(d) == d) for d in sets}
    assert near_duplicates(nothing).count() == 0


def test_components_of_long_paths(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(2, 41)}, 95: 90, 100: 90}


def removed(rows) -> dict:
    """What a byte-by-byte search removes."""
    seen, out = {}, {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone, new = bytearray(len(data)), []
        for i in range(len(data) - 49):
            if data[i:i + 50] in seen:
                gone[i:i + 50] = b"\1" * 50
            new.append(data[i:i + 50])
        seen.update(dict.fromkeys(new))
        out[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone) if not g))
    return out


def test_repeated_text_equals_brute_force(spark, docs, nothing):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_text(docs).collect()}
    assert got == removed(corpus())
    cut = without_repeated_text(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert remove_repeated_text(nothing).count() == 0
    nameless = spark.createDataFrame([(None, "y" * 60, "", 1, "", ""), (1, "y" * 60, "", 1, "", ""), (1, "y" * 60, "", 1, "", "")], DOCS)
    assert [r.n_removed for r in remove_repeated_text(nameless).collect()] == [0, 0, 0]


def test_benchmark_items_in_documents(spark, docs, nothing):
    passage = prose(99, 60)
    items = [(1, " ".join(passage[5:45]).upper()), (2, " ".join(prose(500, 30))), (3, "one two"), (4, None), (5, " "), (None, "one two"),
             (6, " ".join([*passage[:30], *prose(7, 2)]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for doc, text, *_ in corpus():
        for item, said in items:
            own = shingle_set(said)
            if item is not None and own and 100 * len(own & shingle_set(text)) >= 75 * len(own):
                want.add((doc, item))
    found = find_benchmark_items(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 12
    clean = without_benchmark_items(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, *_ in corpus()} - {d for d, _ in want}
    assert find_benchmark_items(nothing, benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_inside_longer_documents():
    items = Items([1, 2, 3, 4, 5], ["one two", "Three", "a b c d", "ONE  two", " "])
    texts = pa.array(["x y one Two z w one two q", "one x two y z three", None, "a b c", "z a b c d", "one two"])
    assert sorted(items.found(texts)) == [(0, 1, 1, 1), (0, 4, 1, 1), (1, 2, 1, 1), (4, 3, 1, 1), (5, 1, 1, 1), (5, 4, 1, 1)]


ODD_TEXTS = ["", " ", "a  b", "a \n b", "don't  stop 's. it's ok, 12.5%  \t z", "<|endoftext|> a <|endoftext|>", "é. ß, 日本語 text", "\x1c a \x1f b",
             "a  b ", " ,", "Line.\nNext line\n\nend", "word " * 50 + "é́ ñ"]


def test_cached_token_ids_equal_those_of_whole_texts():
    own = encoder(default_tokenizer())
    for text in [*ODD_TEXTS, *(t for _, t, *_ in corpus() if t)]:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_keep_their_own_ids(monkeypatch):
    own, r = encoder(default_tokenizer()), random.Random(5)
    # Made-up texts of white space, marks and letters that are hard to split.
    parts = [*"  \n\t\r\x1c\x85\xa0\u2003\u3000ab,.'12_\x00éß×ñ“—٣²日한े\u0301😀", "'re", "!!", "Word", "हि", "<|endoftext|>"]
    texts = [None, "", *("".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(3000)), ""]
    wanted = [own.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    for stretch in (1, 300, 8 << 20):
        monkeypatch.setattr(tokens, "STRETCH", stretch)
        for first in (0, 9):
            found = own.ids_of_all(pa.array(texts)[first:])
            assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == wanted[first:]


def test_words_that_are_not_remembered_are_encoded_once_in_a_text(monkeypatch):
    encoded = []

    class Counting(tokens.Encoder):
        def __missing__(self, word):
            encoded.append(word)
            return super().__missing__(word)

    monkeypatch.setattr(tokens, "CACHED_WORDS", 0)
    own, text = Counting(default_tokenizer()), "rare words, rare words. " * 500
    ids = own.ids(text)
    assert np.frombuffer(ids, "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert 0 < len(encoded) < 10


def test_packing_places_every_id_once(docs, nothing):
    own = encoder(default_tokenizer())
    rows = packing.pack(docs, default_tokenizer()).collect()
    ids = {doc: own.ids(text) + bytes(4) for doc, text, *_ in corpus()}
    assert {r.doc_id: r.doc_tokens for r in rows} == {doc: len(x) // 4 for doc, x in ids.items()}
    ends, filled = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == ends[r.doc_id] and r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        ends[r.doc_id] += r.length
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {doc: len(x) // 4 for doc, x in ids.items()}
    for parts in filled.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 1024
    assert packing.pack(nothing, default_tokenizer()).count() == 0


def test_only_sentences_longer_than_a_sequence_are_cut_inside():
    r = random.Random(8)
    lengths = [r.randint(5, 120) for _ in range(400)] + [3000] + [r.randint(5, 120) for _ in range(100)]
    stream = np.concatenate([[2] * (n - 1) + [1] for n in lengths]).astype("<u4")  # id 1 ends a sentence
    packer = packing._Packer(np.array([False, True, False]), 0)
    packer.add([(1, stream[:9000].tobytes()), (2, stream[9000:].tobytes())])
    sizes = Counter()
    for _, _, length, _, _, sequence, _ in packer.pack(last=True):
        sizes[sequence] += length
    cuts, ends = np.cumsum([sizes[k] for k in sorted(sizes)]), np.cumsum(lengths)
    inside = set(cuts.tolist()) - {9000, *ends.tolist()}
    assert cuts[-1] == len(stream) and max(sizes.values()) <= 1024
    assert 2 <= len(inside) <= 3 and all(ends[399] < cut < ends[400] for cut in inside)


def test_cuts_cost_least():
    r = random.Random(1)
    for _ in range(50):
        places = sorted(r.sample(range(1, 60), 25)) + [62]
        places = [p for k, p in enumerate(places) if k == 0 or p > places[k - 1]]
        penalties = [r.randint(0, 5) for _ in places]
        if max(np.diff([0, *places])) > 10:
            continue
        cost = {0: 0}
        for place, penalty in zip(places, penalties):
            cost[place] = penalty + min(c + 10 - (place - at) for at, c in cost.items() if place - at <= 10)
        cuts = packing.choose_cuts(places, penalties, 10)
        paid = sum(10 - (b - a) + penalties[places.index(b)] for a, b in zip([0, *cuts], cuts))
        assert paid == min(c for at, c in cost.items() if at > places[-1] - 10)


def test_token_files_give_back_every_document(docs, nothing):
    files = token_files.write_token_files(docs, default_tokenizer())
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.doc_id)
    own, at = encoder(default_tokenizer()), 0
    texts = {doc: text for doc, text, *_ in corpus()}
    for r in rows:
        ids = own.ids(texts[r.doc_id]) + bytes(4)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += r.n_tokens
    assert len(rows) == len(texts)
    assert token_files.read_token_files(token_files.write_token_files(nothing, default_tokenizer())).count() == 0


def test_one_document_is_read_from_its_frame_and_damage_is_found():
    out = io.BytesIO()
    writer = token_files.Writer(out)
    for doc in range(600):
        writer.add(doc, np.arange(doc * 10, dtype="<u4").tobytes())
    writer.close()
    reader = token_files.Reader(io.BytesIO(out.getvalue()))
    assert len(reader.frames) > 5 and reader.document(417)[0].tolist() == list(range(4170)) and reader.document(9999) == []
    packed, size, checksum = reader.frames[0]
    reader.frames[0] = packed, size, checksum ^ 1
    with pytest.raises(ValueError):
        list(reader.frame(0))


def test_quality_counts_equal_brute_force(spark, docs, nothing):
    rows = [*corpus(), (900, "a b c d e f\na b c d e f\n# $ x|y\n \n \n" * 3, "", 1, "", "")]
    got = quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    texts = {doc: text or "" for doc, text, *_ in rows}
    for r in got:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r.base_failed and r.kept)
    assert quality.judge_quality(nothing).count() == 0


def test_url_rules_and_blocked_hosts(spark):
    urls = {"https://A.example.ORG/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://x.org/": ("x.org", "/", "org/", "allow"),
            "http://x.org": ("x.org", "", None, "allow"), "http://best-casino.net/a?b#c": ("best-casino.net", "/a", None, "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://y.com/de/#q": ("y.com", "/de/", "com/de/", "block"),
            "nothing": ("", "", None, "allow"), None: ("", "", None, "allow")}
    urls |= {f"http://host{k}.net/": (f"host{k}.net", "/", None, "block" if k % 7 == 0 else "allow") for k in range(700)}
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([(f"host{k}.net",) for k in range(0, 700, 7)] + [("best-casino.net",), (None,)], "host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0), {}).collect()} == {"allow"}


def test_archives_give_back_every_page(spark):
    long = "é<p>WARC/1.1\r\n\r\n</p>" * 9_000
    pages = [(1, "a", long), (2, "b", None), (3, "c", ""), (4, "d", "<p>x</p>\r\n\r\n"), (5, "e", long), (6, "f", "0\r\n\r\n"), (9, None, "<p>x</p>\r\n\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = warc.write_archives(df)
    got = {r.page_id: r for r in warc.archived_pages(warc.read_archives(spark, folder)).collect()}
    first = {}
    for page, _, html in pages:
        data = (html or "").encode()
        origin = first.setdefault(data, page)
        r = got.pop(page)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if origin == page else ("revisit", origin))
    assert not got
    stored = {r.record_id: r.payload for r in warc.read_archives(spark, folder).where("record_type = 'response'").collect()}
    assert bytes(stored["<urn:page:1>"]).decode() == long


def test_archives_name_the_url_of_every_page(spark):
    # The urls are made up; one tries to add a header of its own.
    urls = {1: "http://a.org/x", 2: " http://a.org/a b\r\nWARC-Type: x\n", 3: None, 4: "", 5: "http://ñ.org/\u2028x"}
    pages = spark.createDataFrame([(k, url, "x" * (100_000 if k == 1 else 5)) for k, url in urls.items()], "page_id long, url string, html string")
    got = {r.record_id: r.target_uri for r in warc.read_archives(spark, warc.write_archives(pages)).collect()}
    assert got == {"<urn:page:1>": "http://a.org/x", "<urn:page:2>": "http://a.org/a%20b%0D%0AWARC-Type:%20x", "<urn:page:3>": "urn:page:3",
                   "<urn:page:4>": "urn:page:4", "<urn:page:5>": "http://ñ.org/%E2%80%A8x"}


def test_missing_segments_are_an_error():
    records = list(warc.page_records(1, b"x" * 100_000, 1))
    parsed = list(warc.parse_records(io.BytesIO(b"\r\n\r\n".join([*records, b""]))))
    assert len(parsed) > 2 and parsed[-1][0]["warc-segment-total-length"]
    segments = [{"segment": k + 1, "total_length": None, "block": block} for k, (_, block) in enumerate(parsed[:-1])]
    batch = pa.RecordBatch.from_pydict({"record_id": ["r"], "record_type": ["response"], "refers_to": [None], "digest": [None], "target_uri": [None], "segments": [segments]})
    with pytest.raises(ValueError):
        list(warc._payloads(iter([batch])))


def test_nearest_examples_equal_brute_force():
    r = random.Random(2)
    terms = [f"t{chr(97 + k)}" for k in range(20)]
    texts = [" ".join(r.choices(terms, k=r.randint(0, 6))) for _ in range(400)]
    toxic = np.array([r.random() < 0.3 for _ in texts], int)
    examples = toxicity.Examples(terms, np.linspace(1, 3, 20), list(range(400)), texts, toxic, np.ones(400))
    dense = np.zeros((400, 20))
    for k, name in enumerate(examples.names):
        term, weight = examples.vector(texts[name])
        dense[k, term] = weight
    for text in texts[:60]:
        term, weight = examples.vector(text)
        if len(term):
            cosines = (dense[:, term] @ weight).round(9)
            want = [k for k in np.lexsort((np.arange(400), -cosines))[:toxicity.NEIGHBOURS] if cosines[k] > 0]
            assert examples.nearest(term, weight)[0].tolist() == want


def test_texts_scored_together_share_the_blocks_they_read(monkeypatch):
    # Made-up terms in random order.
    r = random.Random(9)
    terms = [f"t{chr(97 + k)}" for k in range(20)]
    texts = [" ".join(r.choices(terms, k=r.randint(0, 6))) for _ in range(400)] + [None, "other words"]
    toxic = np.array([r.random() < 0.3 for _ in texts], int)
    examples = toxicity.Examples(terms, np.linspace(1, 3, 20), list(range(402)), texts, toxic, np.ones(402))
    alone = [examples.score(text) for text in texts]
    reads, read = Counter(), toxicity.Examples.read
    monkeypatch.setattr(toxicity.Examples, "read", lambda self, block: reads.update([block]) or read(self, block))
    together = list(examples.scores(texts))
    assert [evidence for _, evidence in together] == [evidence for _, evidence in alone]
    assert [score for score, _ in together] == pytest.approx([score for score, _ in alone])
    # Once for the best blocks of each text and once for the rest, in each of two groups of texts.
    assert len(texts) <= 2 * toxicity.TOGETHER and max(reads.values()) <= 4


def test_toxicity_goes_by_how_densely_terms_stand():
    # "grumbol" is a made-up insult; clean texts have it by chance, once in 500 words.
    r, words = random.Random(4), prose(7, 40)

    def text(n: int, hits: int) -> str:
        return " ".join(r.sample([*r.choices(words, k=n - hits), *["grumbol"] * hits], n))

    toxic = np.array([k % 3 == 0 for k in range(300)], int)
    texts = [text(100, r.randint(3, 6)) if label else text(500, r.randint(0, 2)) for label in toxic]
    terms = toxicity.choose_terms(texts, toxic)
    assert "grumbol" in terms and set(words) & set(terms)
    examples = toxicity.Examples(terms, np.array([2.0 if t.startswith("grum") else 0.5 for t in terms]), list(range(300)), texts, toxic, np.ones(300))
    assert all(examples.score(text(10_000, 20))[0] < 0.3 for _ in range(20))
    assert all(examples.score(text(60, 3))[0] > toxicity.TOXIC_FROM for _ in range(20))


def test_toxicity_of_held_out_documents(spark, nothing, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels)
    rows = scored.where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    hits = Counter((r.toxic, r.predicted) for r in rows)
    # Calibration: among documents of similar score, the share of toxic ones is near that score.
    alike = [[r.toxic - r.score for r in rows if int(r.score * 3.999) == k] for k in range(4)]
    assert sum(abs(sum(part)) for part in alike) / len(rows) < 0.05
    assert hits[1, 1] / (hits[1, 0] + hits[1, 1]) > 0.7 and hits[0, 1] / (hits[0, 0] + hits[0, 1]) < 0.01
    assert toxicity.score_toxicity(nothing, labels).count() == 0
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "idiot")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, labels.limit(0)).collect())


def test_main_text_of_pages_not_learnt_from(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    got = main_text.extract_main_text(pages.unionByName(spark.createDataFrame([(-1, None, None), (-2, "u", "")], pages.schema))).collect()
    texts = {r.page_id: r.text for r in got}
    right = sum(texts[k] == " ".join(b.text for b in main_text.blocks(page) if main_text._marked(b.path)) for k, page in html.items())
    assert right / len(html) > 0.99 and texts[-1] == texts[-2] == ""
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_blocks_of_untidy_markup():
    page = """<title>t</title><script>"</p>"</script><article class="post"><p>a&amp;b <b>c</b>d<br>e<p>f \n g</article><div class='ad x'>h<!-- i --></div>j < k"""
    assert [(b.text, b.path) for b in main_text.blocks(page)] == [
        ("a&b cd e", ("article post", "p")), ("f g", ("article post", "p")), ("h", ("div ad x",)), ("j < k", ())]


def test_a_self_closed_drawing_is_empty():
    page = """<svg class="icon" /><article><p>a <svg/>b</p><svg><text>no</text></svg><p>c</p></article><svg width='1'/><p>d"""
    assert [b.text for b in main_text.blocks(page)] == ["a b", "c", "d"]


def test_pipeline_runs_on_a_small_corpus(spark, tmp_path, data_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert 0 < packed.select("doc_id").distinct().count() <= 200
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()
