import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from melodex.llm import packing, token_counts
from melodex.llm.queries import tokenizer_file

SPECIAL = ["<|endoftext|>", "a<|endoftext|> b <|endoftext|>", "</s><s> <unk>", " ", "  ", "a  b", "\x00 a\r\n b"]


def test_counts_equal_the_model(spark, texts):
    import samples

    texts = [*texts, *SPECIAL]
    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sorted(token_counts.count_tokens(samples.table(spark, texts, **samples.CLASHING), path).collect())
    want = [(len((t or "").encode()), len(model.encode(t or ""))) for t in texts]
    assert [(r.n_bytes, r.n_tokens) for r in found] == want
    assert all(r.over_limit == (r.n_tokens > 4096) for r in found)


def test_counts_of_odd_rows(odd, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    assert token_counts.count_tokens(odd, path).count() == 5
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packed_pieces_hold_all_tokens(spark, texts):
    import samples

    texts = [*texts, *SPECIAL]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    packed = packing.pack_documents(
        samples.table(spark, texts, **samples.CLASHING), tokenizer_file("byte_bpe_50k.tiktoken")
    ).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own, at = sorted(pieces[i], key=lambda r: r.piece), 0
        for n, r in enumerate(own):
            data = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(data))
            assert r.length == 2048 or n == 0
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in packed)
    assert len(sequences) <= -(-total // 2048) + 1


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_against_a_plain_search(seed):
    random = np.random.default_rng(seed)
    lengths = random.integers(1, 101, 300)
    sequences, offsets = packing.best_fit(lengths, 100)
    rooms = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [r for r in rooms if r >= lengths[i]]
        room = min(fitting, default=100)
        assert offsets[i] == 100 - room
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[i])
    assert len(set(sequences)) == len(rooms)


def test_packing_odd_rows_in_many_groups(odd, empty):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert packing.pack_documents(empty, ranks).count() == 0
    pieces = packing.tokenize(odd, ranks, keep_ids=True).cache()
    packed = packing.pack(pieces, group_pieces=2).collect()
    assert len(packed) == pieces.count() and all(len(r.ids) == r.length for r in packed)
