import itertools
import re

import pytest

from melodex.llm import fingerprints, near_duplicates
from melodex.operators.components import components


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1)))


def by_hand(texts, width, percent=80):
    """(set size, lowest member of its component) of each text, from all pairs."""
    sets = [shingle_set(t, width) for t in texts]
    lowest = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((lowest[a], lowest[b]), reverse=True)
            lowest = [new if x == old else x for x in lowest]
    return [(len(s), low) for s, low in zip(sets, lowest)]


@pytest.mark.parametrize("width", [4, 5])
def test_against_all_pairs(documents, texts, width):
    found = near_duplicates.near_duplicates(documents, width=width).collect()
    want = by_hand(texts, width)
    assert any(low != i for i, (_, low) in enumerate(want))
    assert [(r.n_shingles, r.component_id) for r in sorted(found)] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_that_the_lowest_text_does_not_link(spark, rng):
    """Chains of edits: neighbours are alike, the ends are not."""
    import samples

    text = samples.prose(rng, 200)
    chain = [text]
    for _ in range(25):
        chain.append(samples.edit(rng, chain[-1], 3))
    rng.shuffle(chain)
    found = near_duplicates.near_duplicates(samples.table(spark, chain), width=4).collect()
    assert [(r.n_shingles, r.component_id) for r in sorted(found)] == by_hand(chain, 4)


def test_odd_rows(odd, empty):
    rows = near_duplicates.near_duplicates(odd).collect()
    assert len(rows) == 5
    assert all(r.kept and r.component_id == r.doc_id for r in rows)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_paths_and_stars(spark, rng):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(160, 150 - 1)]
    rng.shuffle(links)
    frame = spark.createDataFrame([x[:: rng.choice([1, -1])] for x in links], "a long, b long")
    found = dict(tuple(r) for r in components(frame).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in [*range(100, 150), 160]}


def shingles_as_written(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))) if words else None


def test_documents_found_by_fingerprint_bands(documents, texts):
    found = {r.id: r.component for r in fingerprints.near_documents(documents).collect()}
    sets = [shingles_as_written(t) for t in texts]
    lowest = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((lowest[a], lowest[b]), reverse=True)
            lowest = [new if x == old else x for x in lowest]
    # A text is listed when it has a link; all others are alone.
    assert [found.get(i, i) for i in range(len(sets))] == lowest
