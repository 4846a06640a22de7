"""Token ids of whole texts, encoding each distinct word once.

A tokenizer that drops white space gives a text the ids of its words one after the other,
so a batch of texts needs only its distinct words encoded, and of these only what differs in
more than case and a closing punctuation mark. Ids are then gathered per text.
"""

from __future__ import annotations

import os
import sys
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def worker_cache() -> dict:
    """Objects that a Python worker keeps from task to task.

    Functions are sent to tasks by value, with module variables of their own each time, so
    tables that are slow to build are kept with the interpreter.
    """
    return vars(sys).setdefault("_thermofleet_cache", {})


def load_tokenizer(path: str):
    """The tokenizer in the file at ``path``, without truncation and padding.

    Its own threads are turned off, as tasks already use every core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    cache = worker_cache()
    if ("tokenizer", path) not in cache:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache["tokenizer", path] = tokenizer
    return cache["tokenizer", path]


def gather(lists: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated lists number ``picks`` of a flat array, and the length of each.

    List i is ``lists[starts[i]:starts[i + 1]]``.
    """
    sizes = np.diff(starts)[picks]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0)
    at += np.repeat(starts[:-1][picks] - (ends - sizes), sizes)
    return lists[at], sizes


#: Parts of words that a worker keeps the ids of, and the longest of them: about 100 MB.
KEPT_WORDS, KEPT_LENGTH = 500_000, 40


def _encode_new(words: list[str], tokenizer, together: int = 2000) -> list[bytes]:
    """The ids of each word, as little-endian 32-bit numbers.

    Words are encoded many at a time, parted by blanks; each id's place in that text tells
    which word it belongs to.
    """
    found = []
    groups = [words[i: i + together] for i in range(0, len(words), together)]
    for group, encoded in zip(groups, tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
        ends = np.cumsum([len(word) + 1 for word in group])
        places = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64, len(encoded))
        upto = [0, *np.searchsorted(places, ends).tolist()]
        ids = np.array(encoded.ids, "<u4").tobytes()
        found += [ids[4 * i: 4 * j] for i, j in zip(upto[:-1], upto[1:])]
    return found


#: Latin and Cyrillic letters and digits that normalising never turns into a letter and a mark.
LETTERS = "0-9A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ"


def _parts(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct parts that are encoded on their own, those of each word, and where each word's start.

    Parts have a-z for A-Z, and a punctuation mark that ends a word after one of LETTERS is a part.
    Words with ``<|`` may hold special tokens, whose case counts, and stay whole.
    """
    special = pc.match_substring(words, "<|")
    ends = pc.and_not(pc.match_substring_regex(words, f"[{LETTERS}][.,;:!?]$"), special).to_numpy(zero_copy_only=False)
    words = pc.if_else(special, words, pc.ascii_lower(words))
    marked = words.filter(pa.array(ends))
    coded = pa.concat_arrays([words.filter(pa.array(~ends)), pc.utf8_slice_codeunits(marked, 0, -1),
                              pc.utf8_slice_codeunits(marked, -1)]).dictionary_encode()
    found = coded.indices.to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(1 + ends)])
    picks = np.empty(len(found), np.int64)
    first, plain = starts[:-1], len(words) - len(marked)
    picks[first[~ends]], picks[first[ends]], picks[first[ends] + 1] = np.split(found, [plain, len(words)])
    return coded.dictionary, picks, starts


def _encode_distinct(words: pa.Array, counts: np.ndarray, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of distinct words that occur ``counts`` times, and where each word's ids start.

    Ids of parts met before are taken from the worker's store, which takes parts that repeat
    within a batch until it is full.
    """
    parts, picks, first = _parts(words)
    often = (np.bincount(picks, np.repeat(counts, np.diff(first)), len(parts)) > 1).tolist()
    parts = parts.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist
    known = worker_cache().setdefault(("words", id(tokenizer)), {})
    ids = list(map(known.get, parts))
    new = [i for i, found in enumerate(ids) if found is None]
    for i, found in zip(new, _encode_new([parts[i] for i in new], tokenizer)):
        ids[i] = found
        if often[i] and len(parts[i]) <= KEPT_LENGTH and len(known) < KEPT_WORDS:
            known[parts[i]] = found
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat, sizes = gather(np.frombuffer(b"".join(ids), "<u4"), np.concatenate([[0], np.cumsum(sizes)]), picks)
    return flat, np.concatenate([[0], np.cumsum(sizes)])[first]


def encode_words(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Flat ids of all texts as the tokenizer encodes them whole, and each text's id count.

    Only for tokenizers that drop white space, ignore case and part letters and digits from
    punctuation. Texts are cut at blanks and line ends; nulls count as empty.
    """
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    places = coded.indices.to_numpy(zero_copy_only=False)
    flat, starts = _encode_distinct(coded.dictionary, np.bincount(places, minlength=len(coded.dictionary)), tokenizer)
    ids, sizes = gather(flat, starts, places)
    upto = np.concatenate([[0], np.cumsum(sizes)])
    bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
    return ids, np.diff(upto[bounds])
