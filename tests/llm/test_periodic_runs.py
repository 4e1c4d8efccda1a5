"""Periodic runs against a search of all periods, on texts made up for the tests."""

import hashlib
import random

from refundguard.llm.periodic_runs import find_runs, run_digests, with_runs


def all_periods(words):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i:i + length]
            if length >= max(6, 4 * q) and not any(stretch[d:] == stretch[:-d] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(rng, n):
    kinds = rng.choice((1, 2, 3, 30))
    words = [b"w%d" % rng.randrange(kinds) for _ in range(n)]
    start, period = rng.randrange(n + 1), rng.randint(1, 7)
    return words[:start] + [words[start:][(i - start) % period] if start + period <= n else words[i] for i in range(start, n)]


def test_runs_of_many_texts_at_once():
    rng = random.Random(2)
    for _ in range(400):
        texts = [repeating(rng, rng.randint(0, 70)) for _ in range(rng.randint(1, 5))]
        assert find_runs(texts) == [all_periods(words) for words in texts]


def test_runs_within_runs_and_long_texts():
    inner = [b"a"] * 6 + [b"b"]
    assert find_runs([inner * 4])[0] == all_periods(inner * 4)
    line = [b"%d" % i for i in range(5_000)]
    assert find_runs([line * 4 + [b"end"], line * 3]) == [[(0, 20_000, 5_000)], []]


def test_digests_and_odd_rows(spark):
    texts = ["go on  go on\tgo on go on\nstop", None, "", "once only", "a a a a a", "a a a a a a", "x " * 50_000]
    docs = spark.createDataFrame([(i, t, "r", f"own {i}") for i, t in enumerate([*texts, texts[0]])],
                                 "doc_id long, text string, runs string, _found string")
    rows = run_digests(docs).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0])[1:] == (1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("go on stop"))
    assert tuple(rows[1])[1:] == tuple(rows[2])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert rows[3].collapsed_sha256 == sha("once only")
    assert [r.n_runs for r in rows[4:7]] == [0, 1, 1]
    assert rows[6].length == 50_000 and rows[6].collapsed_sha256 == sha("x")
    assert tuple(rows[7])[1:] == tuple(rows[0])[1:]
    assert run_digests(docs.limit(0)).count() == 0
    whole = with_runs(docs)
    assert whole.columns == ["doc_id", "text", "_found", "runs", "collapsed"]
    assert all(r["_found"] == f"own {r.doc_id}" for r in whole.collect())
