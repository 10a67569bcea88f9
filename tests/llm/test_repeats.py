import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import samples
from melodex.llm import repeats
from melodex.llm.suffixes import repeated_windows


def by_hand(texts, length=200):
    """Sizes and checksum of what is left of each text, from a table of all its windows."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = np.zeros(len(b), dtype=bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        yield len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("seed", range(60))
def test_windows_of_random_strings(seed):
    rng = random.Random(seed)
    length, letters = rng.choice([1, 2, 3, 7, 13]), rng.choice(["a", "ab", "abcdefgh"])
    sizes = [0, 1, length, length + 1, 20, 60]
    strings = ["".join(rng.choices(letters, k=rng.choice(sizes))).encode() for _ in range(5)]
    seen = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
    want = [[i for i in range(len(s) - length + 1) if seen[s[i : i + length]] > 1] for s in strings]
    assert [list(found) for found in repeated_windows(strings, length)] == want


@pytest.mark.parametrize("hot", [2000, 1])
def test_against_all_windows(documents, texts, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_STRETCHES", hot)
    found = repeats.summarise(repeats.remove_repeats(documents)).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == list(by_hand(texts))


def test_passages_cut_at_many_places(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_STRETCHES", 1)
    rng = random.Random(8)
    passage, texts = samples.prose(rng, 90), []
    for _ in range(80):
        start, size = rng.randrange(len(passage) // 2), rng.randint(150, 500)
        texts.append(samples.prose(rng, 25) + passage[start : start + size] + samples.prose(rng, 25))
    found = repeats.summarise(repeats.remove_repeats(samples.table(spark, texts))).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == list(by_hand(texts))


def test_odd_rows_and_other_columns(odd, empty, documents):
    rows = repeats.remove_repeats(odd).collect()
    assert len(rows) == 5
    same = [r for r in rows if r.text and r.text.startswith("the same")]
    assert all(bytes(r.kept) == b"" for r in same) and len(same) == 2
    assert repeats.remove_repeats(empty).columns == [
        *[c for c in documents.columns if c not in ("removed", "kept")], "removed", "kept",
    ]
    assert repeats.summarise(repeats.remove_repeats(empty)).count() == 0
