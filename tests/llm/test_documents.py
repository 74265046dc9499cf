"""Each document operator against a brute-force version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from docsift.llm import (decontamination, exact_dedup, language, licenses, packing, repeats, sharding,
                         simhash, token_files, toxicity)
from docsift.llm.tokens import TextEncoder, read_tokenizer, tokenizer_file

SCHEMA = "extra string, doc_id long, text string, lang string, source string, key string, part int"
WORDS = "alpha beta gamma délta epsilon zeta eta theta iota kappa 12 don't étude ok".split()
LONG_WORDS = 30_000


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", ".", ",", "\n", "x"]) for _ in range(n))


PASSAGE = _prose(99, 120)
TEXTS = [None, "", " ", "a", "A  b\tc", "A b c", _prose(1, 300), _prose(1, 300), _prose(1, 299) + " end",
         _prose(2, 50) + PASSAGE + _prose(3, 40), PASSAGE, "x " + PASSAGE + " y", _prose(4, LONG_WORDS),
         "to " * 700, "odd  spaces \n here   and <|endoftext|> tail ", "...", "日本語 テキスト", *["copy " * 90] * 5]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with columns whose names the operators use themselves, one row repeated in full."""
    rows = [("e", i, t, "en" if i % 2 else None, None, "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _all_texts():
    return [*enumerate(TEXTS), (6, TEXTS[6])]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("index_bytes", [repeats.INDEX_BYTES, 2000])
def test_repeated_passages(docs, empty, index_bytes):
    seen = Counter()
    for _, t in _all_texts():
        b = (t or "").encode()
        seen.update(b[k:k + 400] for k in range(len(b) - 399))
    want = []
    for i, t in _all_texts():
        b = (t or "").encode()
        gone = np.zeros(len(b) + 2, np.int64)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k + 1:k + 401] = 1
        kept = bytes(np.frombuffer(b, np.uint8)[gone[1:-1] == 0]) if b else b""
        want.append((i, len(b), int(gone.sum()), int((np.diff(gone) == 1).sum()),
                     hashlib.sha256(kept).hexdigest(), bytearray(kept)))
    assert _sorted(repeats.remove_repeats(docs, index_bytes=index_bytes)) == sorted(want, key=repr)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_rows_share_one_list_of_spans(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_without_spans", lambda texts: texts.withColumn("kept", F.lit(None)))
    rows = repeats.remove_repeats(spark.createDataFrame([(None, _prose(7, 200))] * 6, "doc_id long, text string"))
    for r in rows.collect():
        pairs = list(zip(r.spans[::2], r.spans[1::2]))
        assert pairs and len(pairs) == len(set(pairs))


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for i, t in _all_texts():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    got = _sorted(exact_dedup.mark_copies(docs).drop("kept"))
    assert got == sorted(((i, min(g), len(g), hashlib.sha256(t.encode()).hexdigest())
                          for t, g in groups.items() for i in g), key=repr)
    kept = exact_dedup.mark_copies(docs).filter("kept").collect()
    assert sorted(r.doc_id for r in kept) == sorted(map(min, groups.values()))
    assert exact_dedup.mark_copies(empty).count() == 0


def test_tokens_match_the_tokenizer_and_files_round_trip(spark, docs, empty, tmp_path):
    encoder = TextEncoder(read_tokenizer(tokenizer_file()), keep=20)
    plain = Tokenizer.from_file(tokenizer_file())
    whole = {i: np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()
             for i, t in enumerate(TEXTS)}
    assert {i: encoder.encode(t or "") for i, t in enumerate(TEXTS)} == whole
    token_files.write_token_files(docs, str(tmp_path / "f"), tokenizer_file())
    start, want = 0, []
    for i, _ in sorted(_all_texts(), key=lambda r: r[0]):
        ids = whole[i] + bytes(4)
        want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "f")).collect())) == want
    token_files.write_token_files(empty, str(tmp_path / "g"), tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path / "g")).count() == 0


def test_packed_words_hold_all_sizes_of_ids():
    pick = random.Random(5)
    ids = np.array([pick.getrandbits(pick.choice([1, 3, 9, 16, 31, 58, 64])) for _ in range(5000)] + [1] * 300,
                   np.uint64)
    lengths = np.array([0, 1, 2999, 2300])
    words, offsets, escaped = token_files.pack_ids(ids, lengths)
    assert (token_files.unpack_ids(words, escaped) == ids).all()
    tail = ids[3000:]
    left = escaped[len(escaped) - int((tail >= np.uint64(1 << 60)).sum()):]
    assert (token_files.unpack_ids(words[offsets[3]:], left) == tail).all()


def test_packing(docs, empty):
    rows = packing.pack_documents(docs, tokenizer_file()).collect()
    encoder = TextEncoder(read_tokenizer(tokenizer_file()))
    by_sequence = defaultdict(list)
    for r in rows:
        ids = encoder.whole(TEXTS[r.doc_id] or "") + bytes(4)
        assert zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)]) == r.ids_crc32
        assert r.piece == 0 or r.length == 2048
        by_sequence[r.sequence_id].append((r.offset, r.length))
    total = sum(len(encoder.whole(t or "")) // 4 + 1 for _, t in _all_texts())
    assert sum(r.length for r in rows) == total
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) <= -(-total // 2048) + 1
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_two_pieces_replace_the_smallest_where_they_fill_the_gap():
    plan = packing.plan_sequences({60: 1, 30: 1, 25: 1, 14: 1}, 100)
    assert [sorted(p) for p, _ in plan] == [[14, 25, 60], [30]]


def _filled_one_by_one(pieces, capacity):
    """Sequences filled piece by piece from a plain list, by the rule that the histogram works with."""
    left, out = sorted(pieces, reverse=True), []
    while left:
        taken = []
        for n in list(left):
            if sum(taken) + n <= capacity:
                taken.append(n)
                left.remove(n)
        room = capacity - sum(taken) + taken[-1]
        pairs = [(a, b) for i, a in enumerate(left) for b in left[i + 1:] if taken[-1] < a + b <= room]
        if sum(taken) < capacity and pairs:
            best = max(pairs, key=lambda p: (sum(p), -min(p)))
            left = sorted([*left, taken.pop()], reverse=True)
            for n in best:
                left.remove(n)
                taken.append(n)
        out.append(sorted(taken))
    return out


def _fewest_sequences(pieces, capacity):
    """The least possible number of sequences, from all ways to fill one after the other."""
    best = {0: (1, 0)}  # pieces used so far, as bits: sequences begun, and what the last one holds
    for used in range(1 << len(pieces)):
        count, full = best[used]
        for i, n in enumerate(pieces):
            if not used >> i & 1:
                after = (count, full + n) if full + n <= capacity else (count + 1, n)
                best[used | 1 << i] = min(best.get(used | 1 << i, after), after)
    return best[(1 << len(pieces)) - 1][0]


@pytest.mark.parametrize("seed", range(30))
def test_sequences_are_those_filled_one_by_one_and_nearly_the_fewest(seed):
    pick = random.Random(seed)
    pieces = [pick.randint(1, 20) for _ in range(pick.choice([1, 5, 9]))]
    plan = packing.plan_sequences(Counter(pieces), 20)
    got = sorted(sorted(taken) for taken, times in plan for _ in range(times))
    assert got == sorted(_filled_one_by_one(pieces, 20))
    assert len(got) <= _fewest_sequences(pieces, 20) + 1
    many = [pick.randint(1, 20) for _ in range(300)]
    assert sorted(sorted(t) for t, times in packing.plan_sequences(Counter(many), 20) for _ in range(times)) == sorted(
        _filled_one_by_one(many, 20))


def test_benchmark_passages(spark, docs, empty):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", PASSAGE.lower())
    items = spark.createDataFrame([(1, " ".join(words[20:45]).upper().replace("É", "é")), (2, "OK étude"),
                                   (3, None), (4, "--"), (None, "kappa"), (10, "to to")], "item_id long, text string")
    windows = defaultdict(set)
    for i, t in ((r.item_id, r.text) for r in items.collect()):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])] |= set() if i is None else {str(i)}
    want = []
    for i, t in _all_texts():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hit, found = set(), set()
        for n in set(map(len, windows)):
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        want.append((i, len(w), len(hit), len(found),
                     hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    assert _sorted(decontamination.contamination_report(docs, items)) == sorted(want, key=repr)
    assert decontamination.contamination_report(empty, items).count() == 0
    assert not decontamination.contamination_report(docs, items.limit(0)).filter("contaminated").count()


def test_benchmark_in_several_blocks(docs, spark, monkeypatch):
    items = spark.createDataFrame([(i, _prose(1, 300)[60 * i:60 * i + 200]) for i in range(9)], "item_id long, text string")
    whole = _sorted(decontamination.find_benchmark_words(docs, items))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert _sorted(decontamination.find_benchmark_words(docs, items)) == whole


def _fingerprint(text):
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 2 and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates(docs, empty):
    values = {i: _fingerprint(t) for i, t in enumerate(TEXTS)}
    label = _components(values)
    want = sorted((i, f"{values[i]:016x}", label[i]) for i, _ in _all_texts())
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 5])
def test_chains_of_fingerprints_in_full_buckets(spark, bucket, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    pick, values, value = random.Random(3), [], 0
    for _ in range(120):  # a walk of one to three bits a step, so some neighbours are not linked
        for _ in range(pick.choice([1, 2, 3])):
            value ^= 1 << pick.randrange(12)
        values.append(value)
    values = sorted(set(values) | {1 << 63 | v << 20 for v in values[:30]})
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    found = {r.node: r.component for r in
             simhash.connected_components(simhash.link_fingerprints(prints)).collect()}
    got, want = defaultdict(set), defaultdict(set)
    for v, c in _components({v: v for v in values}).items():
        want[c].add(v)
        signed = v - (v >> 63 << 64)
        got[found.get(signed, signed)].add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_shards(spark, docs, empty):
    rows = sharding.keys_by_content(docs.select(
        "doc_id", sharding.hash_digits("text").alias("content"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")), 4)
    placed = sharding.shard_rows(rows, 4).collect()
    assert sorted(r.doc_id for r in placed) == sorted(i for i, _ in _all_texts())
    for s in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    assert sharding.shard_rows(rows.limit(0), 4).count() == 0
    even = sharding.keys_by_content(spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', CAST(id AS STRING)) AS text", "1 + id % 7 AS size").select(
        "doc_id", sharding.hash_digits("text").alias("content"), "size"))
    sizes = [r.n for r in sharding.shard_rows(even, 16).groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)


def test_licenses(spark, empty):
    mit = licenses.LICENSE_TEXTS["MIT"]
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("\n", "  \n")), (2, mit + " more"),
            (3, "text\nreleased under the mit licence\nReleased under the MIT License.\nend"), (4, None), (5, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_licenses(spark))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == [
        (1, "MIT", [], 0, True), (2, None, [], 0, False), (3, None, ["MIT"], 2, True), (4, None, [], 0, False),
        (5, None, [], 0, False)]
    assert licenses.scan_licenses(empty, licenses.known_licenses(spark)).count() == 0


def test_licenses_of_odd_rows(spark, docs):
    mit = licenses.LICENSE_TEXTS["MIT"]
    long = "filler words\n" * LONG_WORDS + "Released under the MIT License.\n"
    more = spark.createDataFrame([("e", i, t, None, None, "k", 1) for i, t in ((50, mit), (50, mit), (51, long))], SCHEMA)
    got = [(r.doc_id, r.license_id, r.notices) for r in licenses.scan_licenses(
        docs.union(more), licenses.known_licenses(spark)).collect()]
    assert sorted(got, key=repr) == sorted(
        [(i, None, []) for i, _ in _all_texts()] + [(50, "MIT", [])] * 2 + [(51, None, ["MIT"])], key=repr)


def test_licenses_as_they_are_published(spark):
    texts, holder = licenses.LICENSE_TEXTS, "Copyright (c) 2020, A. Person\n"
    bsd = texts["BSD-3-Clause"].replace("the copyright holder nor", "Some Company Inc. nor")
    apache = texts["Apache-2.0"]
    rows = [("MIT", "MIT License\n\n" + holder + texts["MIT"], []),
            ("MIT", "The MIT License (MIT)\n\n" + holder + texts["MIT"], []),
            ("BSD-3-Clause", "BSD 3-Clause License\n\n" + holder + "All rights reserved.\n" + bsd, []),
            ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 A. Person"), ["Apache-2.0"]),
            ("Apache-2.0", apache[:apache.index("   APPENDIX")], []),
            *[(i, texts[i], None) for i in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0")],
            (None, '# Licensed under the Apache License, Version 2.0 (the "License");\n# end', ["Apache-2.0"]),
            (None, "Some text\n" + holder + "All rights reserved.", ["all-rights-reserved"])]
    got = {r.doc_id: r for r in licenses.scan_licenses(
        spark.createDataFrame([(k, t) for k, (_, t, _) in enumerate(rows)], "doc_id long, text string"),
        licenses.known_licenses(spark)).collect()}
    assert [got[k].license_id for k in range(len(rows))] == [i for i, _, _ in rows]
    for k, (_, _, notices) in enumerate(rows):
        assert notices is None or (got[k].notices, got[k].n_notices) == (notices, len(notices))


def test_code_lengths_are_those_of_a_byte_by_byte_model():
    contexts = language._contexts(language._symbols([b"abracadabra abra"]))
    n = language.N
    counts = np.zeros((n,) * 3)
    np.add.at(counts, (contexts // n // n, contexts // n % n, contexts % n), 1)
    bits = language.code_lengths(counts)
    assert np.allclose(np.exp2(-bits[1, 2][counts[1, 2] > 0]), 3 / 4)  # after "ab" always "r", 3 times

    def p(context, symbol):
        seen = counts[context] if len(context) == 2 else counts.sum(axis=(0, 1) if not context else 0)[context or ...]
        below = p(context[1:], symbol) if context else 1 / n
        total, kinds = seen.sum(), (seen > 0).sum()
        return below if not total else seen[symbol] / (total + kinds) if seen[symbol] else kinds / (total + kinds) * below

    for c in ((1, 2), (18, 1), (0, 0), (5, 9)):
        for s in (0, 1, 2, 18, 40):
            assert np.isclose(2 ** -bits[c][s], p(c, s))


def test_languages(spark, docs, empty):
    rows = [(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog with the hat", "en"), ("der hund und die katze mit dem hut", "de")] * 5)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "The dog"), (2, "Die katze und"), (3, None), (4, "12 ..."), (5, "")],
                                "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(odd, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert language.predict_languages(docs, language.train(empty)).filter("lang_pred <> 'und'").count() == 0


def _bits_byte_by_byte(counts, short, text):
    """PPM over the bytes of one text, with ``counts`` of what follows each longer context."""
    s, total = language._symbols([text]).tolist(), 0.0
    for i in range(2, len(s)):
        p = 2.0 ** -float(short[(s[i - 2] * language.N + s[i - 1]) * language.N + s[i]])
        for depth in range(3, 6) if s[i - 1] >= 27 else ():
            seen = counts[_word_context(s, i, depth)]
            if seen:
                whole = seen.total() + len(seen)
                p = seen[s[i]] / whole if seen[s[i]] else len(seen) / whole * p
        total -= np.log2(p)
    return total


def _word_context(s, i, depth):
    before = [s[k] if k > 0 else 0 for k in range(i - 1, i - 1 - depth, -1)]
    end = before.index(0) if 0 in before else depth
    return (*before[:end], *[0] * (depth - end))


def test_related_languages_in_a_script_of_three_bytes_a_character(spark, monkeypatch):
    # Made-up sentences of common Hindi and Marathi words; many words and all letters are shared.
    words = {"hi": "यह एक घर है और मैं पानी पीता हूँ वह किताब पढ़ती हम बाजार जाते हैं नहीं था".split(),
             "mr": "हे एक घर आहे आणि मी पाणी पितो ती पुस्तक वाचते आम्ही बाजार जातो नाही होता".split()}

    def text(lang, i, n):
        pick = random.Random(f"{lang}{i}")
        return " ".join(pick.choice(words[lang]) for _ in range(n))

    rows = [(text(lang, i, 30), lang) for i in range(40) for lang in words]
    model = language.train(spark.createDataFrame(rows, "text string, lang string").repartition(3))
    odd = [text(lang, i, 4) for i in range(100, 150) for lang in words]
    assert np.mean([model.predict(t.encode())[0] == lang for t, lang in zip(odd, list(words) * 50)]) > 0.95
    for k, lang in enumerate(model.languages):
        counts = defaultdict(Counter)
        for t in (t for t, own in rows if own == lang):
            s = language._symbols([t.encode()]).tolist()
            for i in range(3, len(s)):
                for depth in range(3, 6) if s[i - 1] >= 27 else ():
                    counts[_word_context(s, i, depth)][s[i]] += 1
        for t in [*odd[:6], "été 12 日本 घर", "घ"]:
            want = _bits_byte_by_byte(counts, model.bits[:, k], t.encode())
            assert model.code_lengths(t.encode())[k] == pytest.approx(want, rel=1e-6)
    whole = model.code_lengths(" ".join(odd).encode())
    monkeypatch.setattr(language, "BLOCK", 100)
    assert model.code_lengths(" ".join(odd).encode()) == pytest.approx(whole)


def test_toxicity_ignores_which_group_is_named(spark, empty):
    # Made-up sentences; the insults all name one group, so a plain classifier would learn the group.
    pick = random.Random(1)
    rows = [(i, f"{_prose(i, 12)} {pick.choice(['women', 'women', 'men'])} are stupid", 1) if i % 3 == 0 else
            (i, f"{_prose(i, 12)} men {pick.choice(['walk', 'read'])}", 0) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(frame, frame.select("doc_id", "label"))
    assert model.score(b"people are stupid") > 0.7 > 0.5 > model.score(b"they read")
    assert abs(model.score(b"women read") - model.score(b"men read")) < 0.1
    assert 0 <= model.score(None) <= 1
    untaught = toxicity.train(empty, frame.select("doc_id", "label"))
    assert untaught.score(b"any text") == 0.5


def test_toxicity_of_odd_rows(spark, docs, empty):
    # Made-up insults, one at the end of a very long text.
    rows = [("e", 100 + i, f"{_prose(i, 12)} {'you are stupid' if i % 2 else 'you are here'}", None, None, "k", 1)
            for i in range(80)]
    taught = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.train(docs.union(taught), taught.selectExpr("doc_id", "int(doc_id % 2) AS label", "'x' AS text"))
    long = spark.createDataFrame([("e", 99, _prose(5, LONG_WORDS) + " you are stupid", None, None, "k", 1)], SCHEMA)
    got = toxicity.score_texts(docs.union(long), model).collect()
    assert sorted(r.doc_id for r in got) == sorted([*[i for i, _ in _all_texts()], 99])
    for r in got:
        text = long.first().text if r.doc_id == 99 else TEXTS[r.doc_id]
        found = set(toxicity.grams(toxicity.flat_words((text or "").encode())).tolist())
        z = model.bias + sum(w for f, w in zip(model.features.tolist(), model.weights) if f in found)
        assert r.score == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-6)
        assert (r.score >= 0.5) == (r.doc_id == 99)
    assert toxicity.score_texts(empty, model).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, empty, tmp_path):
    root = str(tmp_path)
    item = " ".join(re.findall(r"\w+", _prose(4, 40)))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    left = {}
    for source in (docs, empty):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            source = stage(spark, source, root)
            assert source.columns == docs.columns
            left[name] = left.get(name) or {r.doc_id for r in source.collect()}
    assert not left["language"] & {0, 1, 2, 15} and 16 in left["language"]
    assert not left["exact copies"] & {5, 7, 18} and 17 in left["exact copies"]
    assert 12 in left["near copies"] and 12 not in left["benchmark passages"]
    assert {6, 10} <= left["benchmark passages"]


@pytest.mark.parametrize("from_files", [True, False])
def test_pipeline_judges_repeated_rows_and_rows_without_id(spark, tmp_path, from_files):
    root, item = str(tmp_path), _prose(50, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    near = _prose(51, 400)
    once = [(3, _prose(52, 200)), (2, _prose(52, 200)), (None, _prose(52, 200)), (None, _prose(53, 200)),
            (4, near), (None, near + " end"), (None, "..."), (None, None), (5, _prose(54, 50) + " " + item),
            (None, _prose(55, 50) + " " + item)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in once * 2],
                                 "doc_id long, text string, lang string").repartition(3)
    if from_files:  # the table was loaded twice
        docs.write.parquet(f"{root}/documents.parquet")
        docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        counts.append(docs.count())
    assert counts == [16, 6, 5, 3]
    assert _sorted(docs.select("doc_id", "text")) == sorted([(2, once[0][1]), (None, once[3][1]), (4, near)], key=repr)


def test_pipeline_keeps_texts_where_no_language_is_given(spark, docs, tmp_path):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.identify_language(spark, unlabelled, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == sorted(
        i for i, t in _all_texts() if any(map(str.isalpha, t or "")))


def test_pipeline_packs_documents_in_the_chosen_languages(spark, tmp_path):
    # Made-up sentences in two languages; the last two say no language, so the model must tell.
    words = {"en": "the and with house from river light which under".split(),
             "de": "der und mit haus aus fluss licht welche unter".split()}
    def text(lang, i):
        pick = random.Random(i)
        return " ".join(pick.choice(words[lang]) for _ in range(60))
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["en", "de"] * 10)]
    rows += [(100, text("en", 100), None), (101, text("de", 101), None), (102, "1 2", "en")]
    root = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, root, ["de"]).collect()
    assert {r.doc_id for r in packed} == {*range(1, 20, 2), 101}
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == {*range(20), 100, 101}
    plain = Tokenizer.from_file(tokenizer_file())
    for r in packed:
        ids = plain.encode(dict((i, t) for i, t, _ in rows)[r.doc_id], add_special_tokens=False).ids + [0]
        assert (r.piece, r.start, r.length) == (0, 0, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_document_shards_keep_equal_texts_together(spark, tmp_path):
    texts = [_prose(i, 40) for i in range(400)]
    rows = [(k, t) for k, t in enumerate([*texts, *texts[:200], None, None, *["very common " * 30] * 600])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sharding.document_shards(spark, str(tmp_path)).collect()
    sizes, groups = Counter(), defaultdict(set)
    for r in got:
        text = dict(rows)[r.doc_id] or ""
        assert (r.size, r.text_crc32, r.law) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        sizes[r.shard] += r.size
        groups[text].add(r.shard)
    assert sorted((r.shard, r.slot) for r in got) == sorted(
        (s, k) for s, n in Counter(r.shard for r in got).items() for k in range(n))
    assert len(got) == len(rows) and len(sizes) == 16
    # made-up texts are large for so few: one more or less in a shard is what whole rows allow
    assert max(sizes.values()) - min(sizes.values()) <= 4 * max(r.size for r in got)
    assert len(groups["very common " * 30]) > 1
