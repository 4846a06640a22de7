"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

In the encoding of a text, every prefix that ends where some token ends has one possible last
token. So instead of merging pairs, a word is read once: an automaton over the vocabulary
gives the tokens that end at a byte, longest first, and the first that is compatible with the
last token of the prefix before it is stored. Following these tokens back from the end gives
the ids. All distinct words of a batch go through this side by side in numpy.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from thermofleet.llm.tokens import gather, worker_cache

#: Words as the byte-level pre-tokenizer cuts them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT = "\x00"
NEVER = np.int64(1) << 40


def byte_letters() -> dict[str, int]:
    """The letter that a vocabulary file writes for each byte: printable ones are themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown}
    letters.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)})
    return letters


class Vocabulary:
    """Tables of one byte-level vocabulary: merges, token bytes and the suffix automaton."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        letters, ids = byte_letters(), config["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.length = np.array([len(b) for b in self.bytes])
        # The merge that makes each token: its rank (-1 for single bytes) and its two parts.
        self.born, self.left, self.right = np.full(size, -1), np.zeros(size, int), np.zeros(size, int)
        keys = []
        for rank, pair in enumerate(config["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            made = ids[a + b]
            keys.append(ids[a] << 32 | ids[b])
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = rank, ids[a], ids[b]
        keys = np.array(keys, np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.maybe = np.zeros(1 << 21, bool)
        self.maybe[self._slot(keys >> 32, keys & 0xFFFFFFFF)] = True
        usable = self._usable()
        self._automaton([i for i in ids.values() if usable[i]])

    @staticmethod
    def _slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 40503 ^ b * 9973) & (1 << 21) - 1

    def merge_time(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Twice the rank at which each pair merges, or NEVER."""
        found = np.full(len(a), NEVER)
        at = np.flatnonzero(self.maybe[self._slot(a, b)])
        if len(at):
            keys = a[at] << 32 | b[at]
            place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            hit = self.pairs[place] == keys
            found[at[hit]] = 2 * self.ranks[place[hit]]
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray, until=NEVER) -> np.ndarray:
        """Whether each pair of tokens can stand side by side in an encoding.

        The merges that built the two tokens are undone from the latest on. If the parts then
        touching would have merged before the next merge took one of them away, the pair
        cannot occur. Equal merges go from left to right, so one on the right is later: its
        time is odd.
        """
        fine = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.broadcast_to(until, len(a))
        while len(at):
            crossed = self.merge_time(a, b) < limit
            fine[at[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~crossed & ((born_a >= 0) | (born_b >= 0))
            at, a, b, born_a, born_b = at[go], a[go], b[go], born_a[go], born_b[go]
            undo_a = born_a > born_b
            limit = np.where(undo_a, 2 * born_a, 2 * born_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fine

    def _usable(self) -> np.ndarray:
        """Tokens that are their own encoding; others never appear."""
        made = np.flatnonzero(self.born >= 0)
        usable = np.ones(len(self.born), bool)
        usable[made] = self.compatible(self.left[made], self.right[made], 2 * self.born[made])
        for i in made[np.argsort(self.born[made])].tolist():
            usable[i] &= usable[self.left[i]] and usable[self.right[i]]
        return usable

    def _automaton(self, tokens: list[int]) -> None:
        """States are prefixes of tokens; ``longest`` is the longest token ending a state."""
        children, own, levels = [{}], [-1], [[0]]
        for i in sorted(tokens, key=lambda i: (len(self.bytes[i]), i)):
            state = 0
            for depth, byte in enumerate(self.bytes[i], 1):
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    own.append(-1)
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append(len(children) - 1)
                state = children[state][byte]
            own[state] = i
        self.next = np.zeros((len(children), 256), np.int32)
        self.longest, fallback = np.array(own), np.zeros(len(children), int)
        self.shorter = np.full(len(self.bytes), -1)
        for level in levels:
            for state in level:
                back = fallback[state]
                if state:
                    self.next[state] = self.next[back]
                    if own[state] >= 0:
                        self.shorter[own[state]] = self.longest[back]
                    else:
                        self.longest[state] = self.longest[back]
                for byte, child in children[state].items():
                    fallback[child] = self.next[back, byte] if state else 0
                    self.next[state, byte] = child

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of distinct words, and where each word's ids start."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, 8 * words.offset)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        start, left = offsets[:-1][order], np.sort(sizes)
        last = np.zeros(len(data), np.int32)
        state = np.zeros(len(order), np.int32)
        for place in range(int(sizes.max(initial=0))):
            alive = len(left) - np.searchsorted(left, place, "right")
            at = start[:alive] + place
            state = self.next[state[:alive], data[at]]
            token = self.longest[state]
            open_ = np.flatnonzero(self.length[token] <= place)
            while len(open_):
                t = token[open_]
                before = at[open_] - self.length[t]
                wrong = open_[~self.compatible(last[before].astype(np.int64), t)]
                token[wrong] = self.shorter[token[wrong]]
                open_ = wrong[self.length[token[wrong]] <= place]
            last[at] = token
        ends = np.zeros(len(data), bool)
        at, floor = offsets[1:][sizes > 0] - 1, offsets[:-1][sizes > 0]
        while len(at):
            ends[at] = True
            at = at - self.length[last[at]]
            more = at >= floor
            at, floor = at[more], floor[more]
        upto = np.concatenate([[0], np.cumsum(ends)])
        return last[ends], upto[offsets]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of pieces that are cut into words on their own, and each piece's id count."""
        pieces = pieces.dictionary_encode()
        cut = [[p] if p in self.special else WORDS.findall(p) for p in pieces.dictionary.to_pylist()]
        words = pa.array([w for ws in cut for w in ws], pa.large_string()).dictionary_encode()
        ids, starts = self.encode_words(words.dictionary)
        for i, word in enumerate(words.dictionary.to_pylist() if any(len(c) == 1 and c[0] in self.special for c in cut) else ()):
            if word in self.special:  # written over the first of its ids; the rest are cut off
                ids[starts[i]] = self.special[word]
                ids = np.delete(ids, np.s_[starts[i] + 1: starts[i + 1]])
                starts = np.concatenate([starts[: i + 1], starts[i + 1:] - (starts[i + 1] - starts[i] - 1)])
        flat, sizes = gather(ids, starts, words.indices.to_numpy(zero_copy_only=False))
        upto = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum([len(c) for c in cut])]).astype(int)]
        return gather(flat, upto, pieces.indices.to_numpy(zero_copy_only=False))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every whole text; nulls are empty.

        A blank before a word belongs to it, so texts are cut before blanks and only distinct
        pieces are looked at. Texts with runs of blanks, special tokens or the cutting mark
        are cut into words directly.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        odd = pc.match_substring_regex(texts, "  |" + CUT + "".join("|" + regex.escape(s, special_only=True) for s in self.special))
        odd = np.asarray(odd.to_numpy(zero_copy_only=False), bool)
        found: list = [None] * len(texts)

        def fill(rows, pieces, bounds):
            ids, sizes = self._encode_pieces(pieces)
            upto = np.concatenate([[0], np.cumsum(sizes)])[bounds]
            for row, a, b in zip(rows.tolist(), upto[:-1].tolist(), upto[1:].tolist()):
                found[row] = ids[a:b]

        plain = np.flatnonzero(~odd)
        if len(plain):
            pieces = pc.split_pattern(pc.replace_substring(texts.take(pa.array(plain)), " ", CUT + " "), CUT)
            fill(plain, pieces.flatten(), pieces.offsets.to_numpy() - pieces.offsets[0].as_py())
        if odd.any():
            marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
            lists = []
            for text in texts.take(pa.array(np.flatnonzero(odd))).to_pylist():
                parts = marks.split(text) if marks else [text]
                lists.append([w for p in parts for w in ([p] if p in self.special else WORDS.findall(p))])
            fill(np.flatnonzero(odd), pa.array([w for ws in lists for w in ws], pa.large_string()),
                 np.concatenate([[0], np.cumsum([len(ws) for ws in lists])]).astype(int))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary file's tables, built once in each Python worker."""
    cache = worker_cache()
    if ("vocabulary", path) not in cache:
        cache["vocabulary", path] = Vocabulary(path)
    return cache["vocabulary", path]


def _rounds(path: str, keep: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                piece = batch.slice(at, 2000)
                ids = table.encode(piece.column("text"))
                texts = [table.decode(i) for i in ids]
                little = [i.astype("<u4") for i in ids]
                columns = {"doc_id": piece.column("doc_id"), "n_tokens": pa.array([len(i) for i in ids], pa.int64())}
                if keep:
                    columns |= {"ids": pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())), "decoded": pa.array(texts, pa.string())}
                else:
                    columns |= {"ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in little]),
                                "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return encode


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Token ids of every whole text and the text they decode to: doc_id, n_tokens, ids, decoded.

    Null texts count as empty. Rows are encoded where they are, without a shuffle.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _rounds(vocabulary_path, True), "doc_id long, n_tokens long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of ids and text.

    Ids are hashed as little-endian unsigned 32-bit integers, texts as UTF-8.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _rounds(vocabulary_path, False), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
