"""Byte-pair encoding of whole text columns with a public vocabulary of word-end tokens.

White space only separates, so equal words always get equal ids. Words seen before come from a
cache; the new words of a batch are encoded together. Their symbols lie in one array, and
an index lists, for each adjacent pair that has a merge rule, every position where it occurs. Rules
are taken in ascending rank: one rule is applied to all its positions at once, and only the pairs
next to a merge are looked up again and added to the index.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from libroflow.llm.words import blocks, find_words

DEFAULT_FILE = "word_bpe_49k.json"
END = "</w>"
SPECIAL = 0xFF  # no byte of UTF-8; marks special tokens
SLOT_BITS = 22
CACHED_IDS = 1 << 23  # of known words; only speed depends on it
BYTES_AT_ONCE = 1 << 23  # bounds the memory of one batch's words
WORDS_AT_ONCE = 50_000  # and of one index

# White space beyond ASCII, as the Unicode standard lists it.
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")


def default_path() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it is printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` library that lower-cases,
    drops white space and marks word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END:
            raise ValueError(f"{path} is no BPE vocabulary with word ends")
        vocab = model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, i in chain(vocab.items(), added.items()):
            self.tokens[i] = token
        self.special = list(added)
        self.special_ids = np.array([*added.values(), 0], np.int32)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        alphabet = byte_alphabet()
        self.inner = np.array([vocab[c] for c in alphabet], np.int32)
        self.last = np.array([vocab[c + END] for c in alphabet], np.int32)

        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        left, right, made = (np.array([vocab[x] for x in column], np.int64) for column in (
            [p[0] for p in pairs], [p[1] for p in pairs], [p[0] + p[1] for p in pairs]))
        self.left, self.right, self.made = left, right, made
        self.rank_type = np.min_scalar_type(len(pairs))  # narrow keys sort fastest
        codes = left * len(self.tokens) + right
        self.rank_order = np.argsort(codes, kind="stable")
        self.codes = codes[self.rank_order]
        # A rule may be applied to all its positions at once unless its product takes part in
        # a rule of lower rank, or it joins a token with itself.
        first_use = np.full(len(self.tokens), len(pairs))
        ranks = np.arange(len(pairs))
        np.minimum.at(first_use, left, ranks)
        np.minimum.at(first_use, right, ranks)
        self.at_once = (first_use[made] > ranks) & (left != right)
        self._forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge rule, or -1."""
        codes = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.rank_order[at], -1)

    def _merge(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Apply the rules inside each word; ``ends`` marks the last symbol of a word. Merged
        symbols take the place of their first part; the others become -1."""
        n = len(symbols)
        # The symbol before the first and after the last is a sentinel that no rule holds.
        sym = np.append(symbols, np.int32(-1))
        after = np.arange(1, n + 2, dtype=np.int32)
        after[:n][ends] = n
        before = np.arange(-1, n, dtype=np.int32)
        before[:n][np.append(True, ends[:-1])] = n
        index: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def add(positions: np.ndarray) -> None:
            second = sym[after[positions]]
            ranks = np.where(second >= 0, self._ranks(sym[positions], second), -1)
            keep = ranks >= 0
            positions, ranks = positions[keep], ranks[keep]
            order = np.argsort(ranks.astype(self.rank_type), kind="stable")
            positions, ranks = positions[order], ranks[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else []
            for rank, part in zip(ranks[starts].tolist() if len(ranks) else [], np.split(positions, starts[1:]), strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(heap, rank)
                index[rank].append(part)

        add(np.arange(n, dtype=np.int32))
        word = np.cumsum(np.append(0, ends[:-1]))
        while heap:
            rank = heapq.heappop(heap)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(sym[at] == self.left[rank]) & (sym[after[at]] == self.right[rank])]
            if not len(at):
                continue
            if not self.at_once[rank]:
                # One merge a word, the leftmost; the other positions wait for their turn.
                at = np.sort(at)
                first = np.append(True, word[at][1:] != word[at][:-1])
                if not first.all():
                    index[rank] = [at[~first]]
                    heapq.heappush(heap, rank)
                at = at[first]
            gone = after[at]
            follow = after[gone]
            sym[at] = self.made[rank]
            sym[gone] = -1
            after[at] = follow
            before[follow] = at
            after[n], before[n] = n, n
            earlier = before[at]
            add(np.concatenate([at, earlier[earlier < n]]))
        return sym[:n]

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words``, encoded together, and the number of ids of each."""
        pieces = [[w] if w[0] == SPECIAL else [p.encode() for p in PIECES.findall(w.decode())] for w in words]
        flat = list(chain.from_iterable(pieces))
        data = np.frombuffer(b"".join(flat), np.uint8)
        stops = np.cumsum(np.fromiter(map(len, flat), np.int64, len(flat)))
        ends = np.zeros(len(data), bool)
        ends[stops - 1] = True
        symbols = np.where(ends, self.last[data], self.inner[data])
        special = np.flatnonzero(data == SPECIAL)  # a marker and the token's number
        symbols[special] = self.special_ids[data[special + 1]]
        symbols[special + 1] = -1
        merged = self._merge(symbols, ends)
        kept = np.cumsum(merged >= 0)
        last_piece = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))) - 1
        return merged[merged >= 0].astype("<u4"), np.diff(kept[stops[last_piece] - 1], prepend=0)

    def _normal(self, text: str | None) -> bytes:
        """The vocabulary's normal form of ``text`` with special tokens as marked words."""
        parts = self.special_pattern.split(text or "") if self.special_pattern else [text or ""]
        for i in range(0, len(parts), 2):
            part = parts[i]
            if not part.isascii():
                # Lower-casing a sigma by its place in the word is not part of the normal form.
                part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3")
                for space in WIDE_SPACES:
                    part = part.replace(space, " ")
            parts[i] = part.lower().encode()
        for i in range(1, len(parts), 2):
            parts[i] = bytes([32, SPECIAL, self.special.index(parts[i]), 32])
        return b"".join(parts)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        return list(chain.from_iterable(map(self._encode, blocks([self._normal(t) for t in texts], BYTES_AT_ONCE))))

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self.pool) > CACHED_IDS:
            self._forget()
        found = [find_words(block) for block in blocks(texts)]
        keys = np.concatenate([f.keys for f in found])
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        first, count = self.first[slots], self.count[slots]
        new = np.flatnonzero(self.keys[slots] != keys)
        _, one, which = np.unique(keys[new], return_index=True, return_inverse=True)
        order = np.argsort(one)  # of first occurrence
        one, which = new[one[order]], np.argsort(order)[which]
        words, ends = [], np.cumsum([len(f.keys) for f in found])
        for f, end in zip(found, ends.tolist(), strict=True):
            own = one[np.searchsorted(one, end - len(f.keys)):np.searchsorted(one, end)] - (end - len(f.keys))
            words += [f.data[a:b] for a, b in zip(f.starts[own].tolist(), f.stops[own].tolist(), strict=True)]
        for lo in range(0, len(one), WORDS_AT_ONCE):
            part = one[lo:lo + WORDS_AT_ONCE]
            ids, counts = self._learn(words[lo:lo + WORDS_AT_ONCE])
            first[part], count[part] = len(self.pool) + np.cumsum(counts) - counts, counts
            self.pool = np.append(self.pool, ids)
        first[new], count[new] = first[one][which], count[one][which]
        self.keys[slots[one]], self.first[slots[one]], self.count[slots[one]] = keys[one], first[one], count[one]

        out, at = [], 0
        for f in found:
            n = count[at:at + len(f.keys)]
            stops = np.append(0, np.cumsum(n))
            ids = self.pool[np.repeat(first[at:at + len(f.keys)] - stops[:-1], n) + np.arange(stops[-1])].tobytes()
            bounds = (4 * stops[f.bounds]).tolist()
            out += [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            at += len(f.keys)
        return out

    def _forget(self) -> None:
        """Empty the cache: for each slot, a word's key and where its ids lie in the pool."""
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.first = np.zeros(1 << SLOT_BITS, np.int32)
        self.count = np.zeros(1 << SLOT_BITS, np.int32)
        self.pool = np.zeros(0, "<u4")

    def decode(self, ids: bytes) -> str:
        """The tokens, separated by single spaces: the vocabulary file defines no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The vocabulary at ``path``, kept for later batches of the same Python process."""
    return WordBpe(path)
