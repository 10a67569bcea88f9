import hashlib
import math
import re
import zlib
from collections import Counter

import samples

from melodex.llm import importance

TARGET = ["The ta ri no of VES, kel; mu!", None, "", "ta ri no ves ta ri no", "éß lan 42 dor"]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in found]


def by_hand(texts, target):
    """(features, weight, score, rank) of each text."""
    own, wanted = Counter(), Counter()
    for text in texts:
        own.update(runs(text)[1])
    for text in target:
        wanted.update(runs(text)[1])
    s, t = own.total() + 10000, wanted.total() + 10000
    rows = []
    for i, text in enumerate(texts):
        n_words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([len(found), weight, weight + noise, None, n_words])
    order = sorted((i for i, r in enumerate(rows) if r[4] >= 20), key=lambda i: (-rows[i][2], i))
    for place, i in enumerate(order[: 5 * len(order) // 100], 1):
        rows[i][3] = place
    return [tuple(r[:4]) for r in rows]


def test_against_plain_python(spark, texts):
    data = [*texts, "A-b_c\x00d 7\x7fé", "x", "x y", *(t for t in texts[:30] if t)]
    documents = samples.table(spark, data, **samples.CLASHING)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = sorted(importance.rank(documents, target).collect())
    assert [(r.n_features, r.weight, r.score, r.rank) for r in found] == by_hand(data, TARGET)
    drawn = importance.draw(documents, target)
    assert drawn.columns == documents.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in found if r.rank}


def test_batches_of_several_slices(spark, rng):
    data = [samples.prose(rng, 60_000).title() for _ in range(16)]
    assert sum(len(t.encode()) for t in data) > 1.5 * importance.SLICE_BYTES
    documents = spark.createDataFrame(samples.rows(data), samples.DOCUMENTS).coalesce(1)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = sorted(importance.rank(documents, target).collect())
    assert [(r.n_features, r.weight, r.score, r.rank) for r in found] == by_hand(data, TARGET)


def test_draw_prefers_texts_like_the_target(spark, rng):
    alike = ["kel " * 3 + samples.prose(rng, 5) + " ves no" * 10 for _ in range(20)]
    data = [*(samples.prose(rng, 40) for _ in range(180)), *alike]
    target = spark.createDataFrame([("kel kel ves no ves no ves no " * 20,)], "text string")
    drawn = importance.draw(samples.table(spark, data), target, percent=10)
    chosen = {r.doc_id for r in drawn.collect()}
    assert len(chosen) == 20 and len(chosen & set(range(180, 200))) >= 15


def test_odd_rows(odd, empty):
    rows = importance.rank(odd, odd, percent=100).collect()
    assert len(rows) == 5 and sorted(r.rank for r in rows if r.rank) == [1, 2, 3, 4]
    assert importance.rank(empty, odd).count() == 0
    assert all(r.rank is None for r in importance.rank(odd, empty, percent=0).collect())
