"""Importance resampling against brute force; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from crease.llm.resampling import resample
from crease.llm.span_hash import span_crcs, word_run_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank int"


def runs(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i:i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_crcs_of_spans():
    data = np.frombuffer(random.Random(1).randbytes(3000), np.uint8)
    spans = [(i, i + n) for n in (1, 2, 3, 4, 5, 63, 64, 65, 127, 128, 129, 700, 2000) for i in (0, 1, 77, 999)]
    starts, ends = np.array(spans).T
    assert span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


def test_runs_of_words():
    texts = ["One two, THREE four", None, "", "--", "É1 é" + "x" * 500 + "\x7fb", "a_b\nc\x00d e f g h", "last"]
    for limit in (1, 7, 1 << 17):
        got = Counter((row, crc) for rows, crcs in word_run_crcs(texts, 3, limit) for row, crc in
                      zip(rows.tolist(), crcs.tolist()))
        assert got == Counter((row, zlib.crc32(run)) for row, text in enumerate(texts) for run in runs(text))


def test_resample(spark):
    rng = random.Random(2)
    words = "stone river green walk light over under hill tree house".split()
    rows = [(i, " ".join(rng.choice(words[i % 4:]) for _ in range(rng.choice([5, 19, 20, 21, 60])))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "É" * 200 + " x" * 30), (1 << 60, "hill tree " * 5000), (None, "hill " * 40)]
    target = [(1, "hill tree house hill tree"), (2, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:20]], SCHEMA).repartition(5)
    got = resample(docs, spark.createDataFrame(target, "item_id int, text string")).collect()

    s, t = (Counter(zlib.crc32(run) % 10_000 for _, text in table for run in runs(text))
            for table in (rows + rows[:20], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in s}
    want = []
    for i, text in rows + rows[:20]:
        h = int(hashlib.sha256(f"42:{i}".encode() if i is not None else b"42").hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(run) % 10_000] for run in runs(text))
        want.append((i, len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:4]) for r in got)
    able = sorted((r for r in want if r[1] >= 57), key=lambda r: (-r[3], r[0] or -1))
    drawn = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [tuple(r) for r in drawn] == [(*r, n) for n, r in enumerate(able[:5 * len(able) // 100], 1)]


def test_resample_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resample(nothing, nothing).count() == 0
    one = resample(spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA), nothing).collect()
    assert [(r.doc_id, r.n_features, r["rank"]) for r in one] == [(1, 3, None)]
