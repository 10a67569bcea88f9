import hashlib

import pyarrow as pa

from melodex.llm import fingerprints


def test_edited_copies_and_neighbours(documents, texts):
    found = sorted(fingerprints.compare_with_edits(documents).collect())
    texts = [t or "" for t in texts]
    following = [*texts[1:], texts[0]]
    assert [r.doc_id for r in found] == list(range(len(texts)))
    prints = {}
    for r, own, other in zip(found, texts, following):
        quarter = len(own) // 4
        changed = own[: len(own) - quarter] + other[:quarter]
        assert r.n_chars == len(own)
        assert r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert prints.setdefault(own, r.fingerprint) == r.fingerprint
        assert prints.setdefault(changed, r.edited_fingerprint) == r.edited_fingerprint
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1) >= (own == changed)
    long = [r for r in found if len(set(texts[r.doc_id].split())) > 50 and r.near_next < 0.5]
    assert sum(r.near_edited for r in long) / len(long) > 0.45
    assert all(r.near_edited > r.near_next for r in long)


def test_likeness_estimates_the_shared_part(rng):
    import samples

    words = samples.words(rng, 4000)
    one, other = " ".join(words[:3000]), " ".join(words[1000:])
    a, b = fingerprints.signatures(pa.array([one, other]))
    assert abs((a == b).mean() - 0.5) < 0.2


def test_odd_rows(odd, empty, spark):
    assert fingerprints.compare_with_edits(odd).count() == 5
    assert fingerprints.compare_with_edits(empty).count() == 0
    (only,) = fingerprints.compare_with_edits(odd.where("text LIKE 'another%'")).collect()
    assert only.near_next == 1
