import itertools
import random
import re

import numpy as np
import pytest
import samples
import xxhash

from melodex.llm import simhash


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def lowest_linked(prints, distance=2):
    """The lowest place that links between places lead to, from all pairs."""
    low = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            old, new = sorted((low[a], low[b]), reverse=True)
            low = [new if x == old else x for x in low]
    return low


def test_against_all_pairs(spark, texts):
    extra = [texts[-1] + " end", texts[-1] + " other end", "A b C", "a B\tc", "...", " \x1f "]
    data = [*texts, *extra]
    found = sorted(simhash.near_duplicates(samples.table(spark, data, **samples.CLASHING)).collect())
    prints = [by_hand(t) for t in data]
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    want = lowest_linked(prints)
    assert [r.component_id for r in found] == want and len(set(want)) < len(set(prints))


def neighbours(rng, centre, n, flips):
    found = {centre}
    while len(found) < n:
        start = rng.choice(sorted(found)[:50])
        for bit in rng.sample(range(64), flips):
            start ^= 1 << bit
        found.add(start)
    return [*found]


@pytest.mark.parametrize("bucket_size", [1 << 10, 16])
def test_links_of_dense_and_sparse_patterns(spark, monkeypatch, bucket_size):
    """Small buckets make the search deal out crowded ones again."""
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1, 1 << 63}
    for flips in (1, 2, 3):
        prints |= {*neighbours(rng, rng.getrandbits(64), 150, flips)}
    prints = sorted(prints)
    rows = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    place = {bits: i for i, (bits,) in enumerate(rows)}
    links = simhash.links(spark.createDataFrame(rows, "bits long").repartition(4)).collect()
    low = list(range(len(prints)))
    for a, b in links:
        old, new = sorted((low[place[a]], low[place[b]]), reverse=True)
        low = [new if x == old else x for x in low]
    assert low == lowest_linked(prints)


def test_odd_rows(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == 5
    assert sorted(str(r.component_id) for r in rows) == ["1", "1", "1", "None", "None"]
    assert simhash.near_duplicates(empty).count() == 0
