"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from refundguard.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    warc,
)
from refundguard.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"


def documents(spark, texts, sources=None):
    """Rows with two extra columns whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), "x", "y") for i, (t, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def sentence(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (60, 80, 120, 7, 3, 1)]
    edited = base[1].split()
    edited[40] = "changed"
    return [*base, " ".join(edited), base[0], None, "", "", base[2] + " tail", "long " * 30_000]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        above, row = row, [i]
        for j, d in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
    return row[-1]


def test_repeated_lines_match_edit_distance(spark):
    rng = random.Random(1)
    lines = [sentence(rng, 6) for _ in range(12)]
    for line in lines[:8]:
        changed = list(line)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(changed))
            changed[at:at + rng.randint(0, 1)] = rng.choice(["", "é", "z"])
        lines.append("".join(changed))
    docs = ["\n".join(lines[i:i + 4]) for i in range(0, 20, 4)] + [lines[0] + "\n\n", None, ""]
    found = {r.doc_id: r.repeated for r in line_dedup.repeated_lines(spark, documents(spark, docs)).collect()}
    earlier = []
    for doc_id, text in enumerate(docs):
        expected = []
        for n, line in enumerate((text or "").split("\n")):
            near = any(edits(line, e) <= line_dedup.MAX_EDITS for e in earlier if len(line) >= 20 and len(e) >= 20)
            if line and (line in earlier or near):
                expected.append(n)
            earlier.append(line)
        assert found[doc_id] == expected, doc_id
    kept = line_dedup.drop_repeated_lines(documents(spark, docs), line_dedup.repeated_lines(spark, documents(spark, docs)))
    assert {r.doc_id: r.text for r in kept.collect()}[5] == "\n"


def test_fingerprints_estimate_similarity(spark, texts):
    known = dict(enumerate(texts))
    pairs = [(0, 7), (1, 6), (2, 11), (0, 1), (8, 9), (3, 4)]
    rows = spark.createDataFrame([(a, b, known[a], known[b]) for a, b in pairs], "a long, b long, one string, other string")
    found = rows.select("a", "b", fp.fingerprint(rows["one"]).alias("f"), fp.fingerprint(rows["other"]).alias("g"))
    likeness = {(r.a, r.b): r.likeness for r in found.select("a", "b", fp.likeness(found["f"], found["g"]).alias("likeness")).collect()}
    for a, b in pairs:
        one, other = (near_duplicates.bag(known[x] or "").keys() for x in (a, b))
        expected = len(one & other) / len(one | other) if one | other else 1.0
        assert likeness[a, b] == pytest.approx(expected, abs=0.12)


def test_near_duplicates_share_a_class(spark, texts):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark, documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 1, 7: 0, 8: 8, 9: 8, 10: 8, 11: 2, 12: 12}
    kept = near_duplicates.keep_one_per_class(spark, documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 12]


def test_copies_of_copies_share_the_classes_of_all_pairs(spark):
    rng = random.Random(11)
    base = sentence(rng, 200).split()
    texts = [" ".join(base)]
    for _ in range(60):
        copy = list(base)
        first, *further = rng.sample(range(5, 195, 10), 5)
        for places in ([first], further):
            for at in places:
                copy[at] = sentence(rng, 1)
            texts.append(" ".join(copy))
    bags = [near_duplicates.bag(t) for t in texts]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if expected[a] != expected[b] and near_duplicates.similarity(bags[a], bags[b]) >= near_duplicates.SIMILARITY:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if e == high else e for e in expected]
    for options in ({}, {"part_words": 5_000}):
        rows = near_duplicates.near_duplicate_classes(spark, documents(spark, texts), **options).collect()
        assert [r.class_id for r in sorted(rows)] == expected


@pytest.mark.parametrize(("one", "other"), [
    ({"shared": (60, 1), "own": (40, 1)}, {"shared": (60, 1), "own": (40, 1)}),
    ({"shared": (50, 1)}, {"shared": (50, 2)}),
    ({"shared": (60, 2), "own": (15, 1)}, {"shared": (60, 2), "own": (15, 1)}),
    ({"shared": (30, 7), "own": (10, 3)}, {"shared": (30, 4), "own": (5, 9)}),
])
def test_signatures_estimate_weighted_similarity(one, other):
    """Over many pairs of bags, equal components are as frequent as the bags are alike."""
    rng = np.random.default_rng(4)
    pairs, equal = 60, []
    for _ in range(pairs):
        shared = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
        bags = []
        for bag in (one, other):
            codes = [shared[:bag["shared"][0]], rng.integers(0, 1 << 63, bag.get("own", (0, 0))[0], dtype=np.uint64)]
            counts = np.repeat([bag["shared"][1], bag.get("own", (0, 0))[1]], [len(c) for c in codes])
            bags.append((np.concatenate(codes), counts))
        text = np.repeat([0, 1], [len(b[0]) for b in bags])
        found = near_duplicates.signatures(text, *(np.concatenate(x) for x in zip(*bags, strict=True)), 2)
        equal.append((found[0] == found[1]).mean())
    total = lambda bag: sum(n * k for n, k in bag.values())
    common = min(one["shared"][1], other["shared"][1]) * min(one["shared"][0], other["shared"][0])
    assert np.mean(equal) == pytest.approx(common / (total(one) + total(other) - common), abs=0.03)


def test_archives_keep_every_payload(spark):
    html = ["<p>" + "x" * 200, "<p>" + "x" * 200, "short", "short", None, "", "a\r\n\r\nWARC/1.1\r\n" + "é" * 90, "<p>" + "x" * 200]
    pages = spark.createDataFrame([(i, f"http://made.up/{i}" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    from refundguard.session import work_dir
    path = work_dir(spark, "warc-test") + "/files"
    warc.write_archives(spark, pages, path)
    found = {r.page_id: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 0) if i in (1, 7) else ("response", None))


def test_secret_patterns_and_random_strings(spark):
    # Credentials made up for the test.
    rng = random.Random(2)
    random_strings = ["".join(rng.choices("0123456789abcdefABCDEFGHXYZ", k=32)) for _ in range(60)]
    ordinary = [sentence(rng, 20) for _ in range(60)]
    held_out = "".join(rng.choices("0123456789abcdefABCDEFGHXYZ", k=32))
    texts = [f"{o} token = {s}" for o, s in zip(ordinary, random_strings, strict=True)]
    texts += [f"é {held_out} abcdefghijabcdefghijabcdefghij", "PASSWORD: short", "api_key='abcdef' AKIA" + "A1" * 8, None]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in secret_scan.scan_secrets(spark, docs, secret_scan.train(docs)).collect()}
    assert found[60].spans == "random:2:34"
    assert (found[61].n_assign, found[61].spans) == (0, "")
    assert found[62].spans == "assign:0:15,access:17:37"
    assert found[63].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(0, 40)) for _ in range(200)] + [None]
    sources = [rng.choice(["a", "a", "a", "b", None]) for _ in texts]
    rows = mixing.fair_queue(documents(spark, texts, sources)).groupBy("source", "target", "source_size").sum("taken").collect()
    assert sum(r["sum(taken)"] for r in rows) == pytest.approx(sum(len((t or "").split()) for t in texts), abs=3)
    for r in rows:
        assert r["sum(taken)"] == pytest.approx(r["target"], abs=1) and r["target"] <= 3 * r["source_size"]
    assert mixing.mix(documents(spark, texts, sources)).columns == documents(spark, texts).columns


def test_token_ids_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.array([0]), rng.zipf(1.3, 5000) % 70_000, np.arange(70_000)):
        assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()


@pytest.fixture(scope="module")
def tokenizer():
    """A byte-level tokenizer of single bytes and a few merges."""
    merges = [("t", "h"), ("th", "e"), ("Ġ", "the"), ("Ċ", "Ċ"), ("n", "\u0120"), (",", "."), ("Ã", "©")]
    pieces = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *("".join(m) for m in merges)]
    made = Tokenizer(models.BPE({p: i for i, p in enumerate(pieces)}, merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return made


def test_words_are_encoded_as_in_whole_texts(tokenizer):
    encode = token_files.WordEncoder(tokenizer.to_str())
    rng = random.Random(3)
    texts = ["a\tb\tc\n\n\nd", "a\u00a0b\u00a0c\n\n\nd", "a\tb  c", "the then\nthe a", " the", "the\n", "\n", "", "the,. don't"]
    texts += ["".join(rng.choices("the, .\n'é½1½ßж", k=rng.randint(1, 15))) for _ in range(3_000)]
    for text in texts:
        assert np.frombuffer(encode(text), dtype="<u4").tolist() == tokenizer.encode(text).ids, repr(text)


def test_token_files_hold_every_text_in_order(spark, tokenizer, texts, tmp_path):
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    docs = documents(spark, texts)
    encoded = [np.array([*tokenizer.encode(t or "").ids, token_files.END_ID], dtype="<u4") for t in texts]
    starts = np.cumsum([len(e) for e in encoded]) - [len(e) for e in encoded]
    expected = [(i, int(s), len(e), zlib.crc32(e.tobytes())) for i, (s, e) in enumerate(zip(starts, encoded, strict=True))]
    index = token_files.encoded_index(spark, docs.repartition(5, "text"), str(tmp_path / "tokenizer.json"))
    assert sorted(map(tuple, index.collect())) == expected
    assert token_files.encoded_index(spark, docs.limit(0), str(tmp_path / "tokenizer.json")).count() == 0


def test_pipeline_keeps_the_mixing_order(spark, sf0001, tokenizer, tmp_path, monkeypatch):
    import corpus_pipeline
    tokenizer.save(str(tmp_path / token_files.TOKENIZER))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    kept = []

    def watched(spark, docs, folder):
        # Rows in the order of their files, each read whole.
        kept.extend(r.doc_id for path in sorted(docs.inputFiles()) for r in spark.read.parquet(path).coalesce(1).collect())
        return corpus_pipeline.token_ids(spark, docs, folder)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], ("token_files", watched)])
    rows = corpus_pipeline.run(spark, sf0001).orderBy("start").collect()
    assert len(kept) > 100 and kept != sorted(kept)
    assert [r.doc_id for r in rows] == kept
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 30)) for _ in range(400)]
    texts += texts[:50] + [None, ""]
    rows = sharding.assign_shards(spark, documents(spark, texts), 4).collect()
    of = {}
    for r in rows:
        of.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in of.values())
    loads = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(loads) - min(loads) < 0.02 * sum(loads)
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_shards_hold_every_row_once(spark):
    from refundguard.session import work_dir
    rng = random.Random(12)
    rows = [(rng.choice([None, 1, 2]), rng.choice([None, "", sentence(rng, 9)])) for _ in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = work_dir(spark, "shards-test") + "/files"
    sharding.write_shards(docs, sharding.assign_shards(spark, docs, 4), path)
    written = spark.read.parquet(path)
    assert written.columns == ["doc_id", "text", "shard"]
    assert sorted(map(repr, rows)) == sorted(repr((r.doc_id, r.text)) for r in written.collect())


def test_benchmark_matches_are_whole(spark):
    rng = random.Random(9)
    items = [sentence(rng, 25), sentence(rng, 4), None, ""]
    words = items[0].split()
    texts = [
        sentence(rng, 30) + " " + " ".join(words[3:18]).upper() + ", " + sentence(rng, 5),
        " ".join(words[:9]), f"x {items[1]} y", None, sentence(rng, 50),
    ]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts)
    found = {r.doc_id: r.m for r in decontamination.with_matches(spark, docs, bench, "m").collect()}
    assert (found[0].n_hit, found[0].item_ids, found[0].first_words, found[0].match_words) == (15, [0], [30], [15])
    assert [found[i].n_hit for i in range(1, 5)] == [0, 4, 0, 0]
    assert sorted(r.doc_id for r in decontamination.decontaminate(spark, docs, bench).collect()) == [1, 3, 4]


def matches_of_all_pairs(text, items, window):
    """Hit words, items, and the longest match from each place that no earlier one holds."""
    found = decontamination.words(text)
    hit, owners, spans, until = set(), set(), [], 0
    tests = {i: ws for i, t in items if (ws := decontamination.words(t))}
    for at in range(len(found)):
        best = 0
        for item, ws in tests.items():
            for begin in range(len(ws)):
                n = 0
                while at + n < len(found) and begin + n < len(ws) and found[at + n] == ws[begin + n]:
                    n += 1
                if n >= min(window, len(ws)):
                    owners.add(item)
                    best = max(best, n)
        hit.update(range(at, at + best))
        if best and at + best > until:
            spans.append((at, best))
            until = at + best
    return len(found), len(hit), sorted(owners), spans


@pytest.mark.parametrize("block_bytes", [1_000_000, 60])
def test_benchmark_matches_equal_all_pairs(spark, block_bytes):
    rng = random.Random(12)
    few = lambda n: " ".join(rng.choices("abc", k=n))
    items = [(i, few(rng.randint(1, 14))) for i in range(12)] + [(12, ""), (13, None), (14, "a a a a a a a a")]
    texts = [few(rng.randint(0, 40)) + rng.choice([" zz ", " "]) + few(9) for _ in range(60)] + [None, "", "c " * 30]
    items = [(i, t) for i, t in items if not t or len(t.split()) > 3] + items[-1:]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    found = decontamination.with_matches(spark, docs, bench, "m", window=6, block_bytes=block_bytes).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, n_hit, owners, spans = matches_of_all_pairs(r.text, items, 6)
        assert (r.m.n_words, r.m.n_hit, sorted(r.m.item_ids)) == (n_words, n_hit, owners)
        if block_bytes > 60:
            assert list(zip(r.m.first_words, r.m.match_words, strict=True)) == spans
    free = decontamination.decontaminate(spark, docs, bench, block_bytes).count()
    assert free == sum(matches_of_all_pairs(t, items, decontamination.WINDOW)[1] == 0 for t in texts)


def test_repeated_words_take_linear_work():
    tests = decontamination.TestSuffixes([(1, "again " * 100_000), (2, "again " * 50)], 10)
    match = decontamination._match_shard([[b"again"] * 100_000, [b"again"] * 20], tests)
    assert match["n_hit"].tolist() == [100_000, 20]
    assert [list(i) for i in match["item_ids"]] == [[1, 2], [1, 2]]
    assert [list(n) for n in match["match_words"]] == [[100_000], [20]]


def test_severity_on_held_out_texts(spark):
    # Insults and labels made up for the test.
    rng = random.Random(6)
    texts, toxic = [], []
    for i in range(300):
        bad = i % 4 == 0
        insult = " ".join(rng.choice(["zzblockhead", "zzblockish", "qqnitwit"]) for _ in range(rng.randint(1, 5))) if bad else ""
        texts.append(f"{sentence(rng, 15)} {insult} {sentence(rng, 15)}")
        toxic.append(int(bad))
    docs = documents(spark, [*texts, None])
    labels = spark.createDataFrame([(i, None, t) for i, t in enumerate(toxic[:200])], "doc_id long, quality int, toxic int")
    model = toxicity.train(spark, docs, labels)
    wrong = sum((model.severity(texts[i]) >= toxicity.REJECT_FROM) != bool(toxic[i]) for i in range(200, 300))
    assert wrong <= 2 and model.severity(None) < toxicity.REJECT_FROM


def test_empty_tables(spark):
    empty = documents(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_dedup.repeated_lines(spark, empty).count() == 0
    assert near_duplicates.keep_one_per_class(spark, empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert sharding.assign_shards(spark, empty).count() == 0
    assert decontamination.decontaminate(spark, empty, bench).count() == 0
    assert toxicity.remove_toxic(spark, empty, labels).count() == 0
    assert secret_scan.scan_secrets(spark, empty, secret_scan.train(empty)).count() == 0
