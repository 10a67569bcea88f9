from collections import Counter, defaultdict
from hashlib import sha256

import samples
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from melodex.llm import alignment
from melodex.llm.queries import tokenizer_file

EXTRA = ["<|endoftext|> a </s><s>", "</s>", " ", "   ", "a  b   c", "\x00 a\r\n b", "日本語のテキスト", "🙂🙃 x", "a▁b", "=" * 70]


def spans(parts):
    at = 0
    for part in parts:
        yield at, at + len(part)
        at += len(part)


def by_hand(texts):
    """Groups of each text, from the spans of its tokens."""
    a_model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = byte_letters()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        a_parts = [bytes(letters[c] for c in token) for token in a.tokens]
        b = b_model.encode(text or "")
        pieces = map(b_model.id_to_piece, b)
        b_parts = [
            bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
            for p in pieces
        ]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            yield []
            continue
        a_spans, b_spans = [*spans(a_parts)], [*spans(b_parts)]
        ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        yield [
            (
                [i for i, (_, e) in zip(a.ids, a_spans) if low < e <= high],
                [i for i, (_, e) in zip(b, b_spans) if low < e <= high],
            )
            for low, high in zip([0, *ends], ends)
        ]


def byte_letters():
    """Which byte each letter of a byte-level vocabulary stands for: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def test_against_spans_of_the_tokens(spark, texts):
    data = [t for t in texts if len(t or "") < 9000] + EXTRA
    groups = [*by_hand(data)]
    assert ByteLevel().decode(["Ġa"]) == " a" and sum(map(bool, groups)) > 60
    assert any(len(a) > 1 and len(b) > 1 for found in groups for a, b in found)
    links = [Counter((x, y) for a, b in found for x in a for y in b) for found in groups]
    held, best = Counter(pair for own in links for pair in own), defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    table = samples.table(spark, data, **samples.CLASHING)
    found = sorted(alignment.judge_links(table, *files).collect())
    for row, own, pairs in zip(found, groups, links, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in own)
        assert row.groups_sha256 == (sha256(text.encode()).hexdigest() if own else ""), data[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own))
        assert row.n_links == pairs.total()
        assert row.n_best == sum(n for p, n in pairs.items() if held[p] == best[p[0]])
        assert row.count_sum == sum(n * held[p] for p, n in pairs.items())


def test_rare_pairs_are_joined_too(documents, monkeypatch):
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    want = sorted(alignment.judge_links(documents, *files).collect())
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 100)
    assert sorted(alignment.judge_links(documents, *files).collect()) == want


def test_odd_rows_and_kept_groups(odd, empty):
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    rows = alignment.judge_links(odd, *files).collect()
    assert len(rows) == 5 and [r for r in rows if not r.n_a][0].groups_sha256 == ""
    assert alignment.judge_links(empty, *files).count() == 0
    kept = alignment.align_documents(odd, *files, keep_groups=True).collect()
    assert all((r.groups == "") == (r.n_groups == 0) and r.groups.count("|") == r.n_groups for r in kept)


def test_links_of_large_groups(monkeypatch):
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    aligner = alignment.Aligner(*files)
    texts = ["🙂🙃 多言語のテキスト " * 3, "", "unbelievable words"]
    want = aligner.align(texts)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 0)
    found = aligner.align(texts)
    for name in ("a_ids", "b_ids", "times", "bounds"):
        assert (getattr(found, name) == getattr(want, name)).all()
    assert want.times.sum() == want.sizes[3].sum() > 0
