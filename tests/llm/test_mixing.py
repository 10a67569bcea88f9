import re

import pytest

from melodex.llm import mixing


def targets_by_hand(sizes, weights=(1, 2, 3), most=3):
    """Share all words by weight; what a full source can't take is shared by the others."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_taken_words(documents, texts):
    found = mixing.mix(documents).collect()
    sizes, target, taken, largest = {}, {}, {}, {}
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r["size"])
        target[r.source] = r.target
    assert target == pytest.approx(targets_by_hand(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1, s
    again = mixing.mix(documents.repartition(3)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in found}


def test_full_sources_and_better_documents_first(spark):
    clean, odd = "plain words only here", "odd ## words && here %%"
    data = [(i, clean if i % 2 else odd, "big") for i in range(4000)]
    data += [(5000 + i, clean, "small") for i in range(10)]
    documents = spark.createDataFrame(data, "doc_id long, text string, source string")
    rows = mixing.mix(documents, weights=(1, 9)).collect()
    assert {r.copies for r in rows if r.source == "small"} == {3}
    part = mixing.mix(documents.where("source = 'big'").selectExpr("doc_id", "text", "if(doc_id < 3000, 'a', 'b') source"))
    rest = [r for r in part.collect() if r.source == "a"]
    extra = [r.text == clean for r in rest if r.copies > 0]
    assert 0.6 < sum(extra) / len(extra) < 0.95


def test_odd_rows(odd, empty):
    assert mixing.mix(odd).count() == 5
    assert mixing.mix(empty).count() == 0
    assert {r.copies for r in mixing.mix(odd.where("text IS NULL")).collect()} == {0}
