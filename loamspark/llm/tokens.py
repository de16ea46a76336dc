"""Token ids of whole texts with a public vocabulary, one look-up per distinct unit.

The vocabulary splits a text at white space and between letters, digits and
other signs, and encodes each unit on its own.  Texts repeat few distinct units
many times, so units are found and hashed with NumPy, only new ones go through
the tokenizer, and ids are gathered from its answers.  Words holding anything
but plain ASCII signs and western European letters are left whole for the
tokenizer to split by its own rules.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loamspark.llm import rawtext

#: Distinct units remembered by a task; beyond it the memory starts afresh.
REMEMBERED = 1_500_000

_LETTER, _DIGIT, _SIGN, _ODD = 1, 2, 3, 4
_KIND = np.full(256, _ODD, np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[33:127] = _SIGN
_KIND[48:58] = _DIGIT
_KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3]] = _LETTER
_KIND[ord("'")] = _ODD  # begins a contraction or not, by what follows


def definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's text, read once where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _units(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every unit, and whether it is an odd word left whole."""
    kind = _KIND[raw]
    wide = raw >= 0x80
    if wide.any():  # only the two-byte letters from U+00C0 to U+00FF count as letters
        after = np.zeros(len(raw), bool)
        after[1:] = raw[:-1] == 0xC3
        kind[wide & (raw < 0xC0) & (~after | (raw == 0x97) | (raw == 0xB7))] = _ODD
    inside = kind != 0
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[offsets] = True
    first = inside & fresh[:-1]
    first[1:] |= inside[1:] & ~inside[:-1]
    last = inside & fresh[1:]
    last[:-1] |= inside[:-1] & ~inside[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    whole = np.zeros(len(start), bool)
    whole[np.searchsorted(start, np.flatnonzero(kind == _ODD), "right") - 1] = True
    split = inside.copy()
    split[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    if whole.any():
        size = (end - start)[whole]
        at = np.repeat(start[whole] - np.cumsum(size) + size, size) + np.arange(size.sum())
        split[at] = False
    split |= first
    units = np.flatnonzero(split)
    word = np.cumsum(first[units]) - 1
    stop = np.minimum(np.append(units[1:], len(raw)), end[word])
    return units, stop, whole[word]


class TextTokenizer:
    """Encodes batches of texts; special-token strings in a text are ordinary text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(vocabulary)
        self.full.encode_special_tokens = True
        bare = json.loads(vocabulary)
        bare |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
        self.bare = Tokenizer.from_str(json.dumps(bare))
        names = self.bare.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True
        # Bytes that the vocabulary writes as characters from U+0100 on, in byte order.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = iter(range(256, 512))
        self.signs = "".join(chr(b if b in printable else next(other)) for b in range(256))
        self.signs = self.signs[:32] + " " + self.signs[33:]
        self._forget()

    def _forget(self) -> None:
        self.hash, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, units: list[bytes], whole: np.ndarray) -> None:
        plain = np.flatnonzero(~whole)
        ids, size = [], np.zeros(len(units), np.int64)
        if len(plain):
            text = b" ".join([units[i] for i in plain]).decode().lower().encode()
            text = codecs.charmap_decode(text, "strict", self.signs)[0]
            own = np.array(self.bare.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            size[plain] = np.diff(np.flatnonzero(self.ends[own]), prepend=-1)
            ids.append(own)
        odd = np.flatnonzero(whole)
        if len(odd):
            found = [e.ids for e in self.full.encode_batch_fast([units[i].decode() for i in odd], add_special_tokens=False)]
            size[odd] = [len(x) for x in found]
            ids.append(np.array([i for x in found for i in x], np.uint32))
        order = np.concatenate([plain, odd])
        at = np.zeros(len(units), np.int64)
        at[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        self.ids = np.concatenate([self.ids, *ids])
        known = np.concatenate([self.hash, hashes])
        by = np.argsort(known)
        self.hash, self.at, self.size = known[by], np.concatenate([self.at, at])[by], np.concatenate([self.size, size])[by]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null counts as empty."""
        for _, raw, offsets in rawtext.chunks(column):
            if not len(raw):
                yield from (np.zeros(0, np.uint32) for _ in offsets[1:])
                continue
            start, end, whole = _units(raw, offsets)
            hashes = rawtext.RollingHash(raw, _CASELESS).of(start, end)
            distinct, one, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.hash) > REMEMBERED:
                self._forget()
            place = np.searchsorted(self.hash, distinct)
            new = np.ones(len(distinct), bool)
            if len(self.hash):
                new = self.hash[np.minimum(place, len(self.hash) - 1)] != distinct
            if new.any():
                data, pick = raw.tobytes(), one[new]
                self._learn(distinct[new], [data[a:b] for a, b in zip(start[pick].tolist(), end[pick].tolist())], whole[pick])
                place = np.searchsorted(self.hash, distinct)
            place = place[which]
            size = self.size[place]
            total = np.zeros(len(size) + 1, np.int64)
            np.cumsum(size, out=total[1:])
            ids = self.ids[np.repeat(self.at[place] - total[:-1], size) + np.arange(total[-1])]
            cut = total[np.searchsorted(start, offsets)]
            for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
                yield ids[a:b]


_CASELESS = rawtext.byte_codes(lower=True)
