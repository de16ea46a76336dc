"""Token ids against the tokenizer itself, and packing against its rules."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loamspark.llm import packing, tokens

# Invented texts with everything that could split differently.
TEXTS = [
    None, "", " ", "The cat's 'tis it'll we've!'s don't", "été ÉTÉ Œuvre naïve Straße 12345 a1b2", "x y z\x1c\x85w", "日本語 text—“quoted”…ok",
    "é combining", "<|endoftext|> <|startoftext|>", "ΣΑΣ İstanbul ½ ª × ÷ ×a", "tab\tnew\nline\r\nfeed\x0b\x0c", "a" * 5000, "!!!??? --- 's'", "\x00\x01 nul\x00l", "🙂🙂 ok🙂",
]


def plain(texts):
    full = Tokenizer.from_str(tokens.definition())
    full.encode_special_tokens = True
    return [e.ids for e in full.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_ids_equal_the_tokenizers():
    rng = random.Random(1)
    alphabet = "aAbé É'.,s t1-\n×ñ—ll"
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(3000)]
    ours = tokens.TextTokenizer(tokens.definition())
    for _ in range(2):  # the second time from memory
        assert [x.tolist() for x in ours.encode(pa.array(texts))] == plain(texts)


def test_first_fit_takes_the_first_sequence_with_room():
    rng = random.Random(2)
    for n in (1, 2, 3, 50, 257):
        sizes = sorted((rng.randint(1, 100) for _ in range(n)), reverse=True)
        free, want = [], []
        for size in sizes:
            at = next((i for i, room in enumerate(free) if room >= size), len(free))
            free += [100] * (at == len(free))
            free[at] -= size
            want.append(at)
        assert packing.first_fit(sizes, 100) == want


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choice(["soil", "Water", "x9"]) for _ in range(rng.randrange(400))) for _ in range(100)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, "lost id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    found = packing.pack_documents(docs, tokens.definition(), sequence=64, group=40).collect()
    ids = {i: np.array([*x, 1], "<u4") for i, x in enumerate(plain(texts))}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, own in ids.items():
        got = sorted((r.start, r.length, r.ids_crc32) for r in pieces[i] if r.doc_tokens == len(own))
        want = [(a, len(own[a : a + 64]), zlib.crc32(own[a : a + 64])) for a in range(0, len(own), 64)]
        assert got == sorted(want * (2 if i == 3 else 1))
    assert len(pieces[None]) == 1
    for own in sequences.values():
        ends = 0
        for at, length in sorted(own):
            assert at == ends
            ends += length
        assert ends <= 64
    assert packing.pack_documents(docs.limit(0), tokens.definition()).count() == 0


def test_pieces_of_few_long_texts_are_packed_in_many_groups(spark, monkeypatch):
    fit = packing.first_fit

    def bounded(sizes, room):
        assert len(sizes) <= 200
        return fit(sizes, room)

    monkeypatch.setattr(packing, "first_fit", bounded)
    docs = spark.createDataFrame([(i, "soil water " * 1000) for i in range(2)], "doc_id long, text string")
    assert packing.pack_documents(docs, tokens.definition(), sequence=4, group=100).count() == 2 * 501
