"""Whole-text tokenizing at the cost of the distinct words.

Byte-pair merging is by far the dearest step of a tokenizer, and most words of a
corpus occur many times.  Here a batch of texts is cut into words with Arrow's
vectorised functions, only words not seen before go to the tokenizers library,
and the texts' tokens are put together again from theirs.  The cuts are made only
where the library's own split rules cut too, so the tokens are the library's.

Two kinds of vocabulary files are supported: those that drop white space
(``token_ids``) and byte-level ones that keep it (``token_counts``).
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept per Python worker: at most so many recent ones, and as many before them.
CACHE_WORDS = 100_000
# Text bytes handled at once, so that long texts do not add up to large arrays.
SLICE_BYTES = 1 << 20

# A word of Latin letters, which every split rule keeps in one piece, and its closing punctuation.
PLAIN = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,!?;:]*)")
# White space (and separators) that byte-level vocabularies keep.
SPACE = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# White space beside white space or at an end of the text, where a single space is not a safe cut.
UNSAFE = f"^{SPACE}|{SPACE}{SPACE}|{SPACE}$"
# Byte-level vocabularies write each byte as one visible character: itself, or the next free one from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SHOWN = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; read by the caller, so that tasks need no local copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


class _Cache(dict):
    """Values of recent words.  Once it is full its words become the old ones, and only those in use come back."""

    old: dict = {}

    def __missing__(self, word: str):
        if word in self.old:
            self[word] = self.old[word]
            return self.old[word]
        return None

    def trim(self) -> None:
        if len(self) > CACHE_WORDS:
            self.old = dict(self)
            self.clear()


@functools.lru_cache(maxsize=4)
def _cache(vocabulary: str, what: str) -> _Cache:
    return _Cache()


def _values(words: list[str], vocabulary: str, what: str, value: Callable, fold: bool) -> list:
    """``value(token ids)`` of each distinct word, from the cache or the library.

    A plain word goes straight to the library's merging step, without its
    closing punctuation, which is always a run of its own behind a letter.
    """
    cache, library = _cache(vocabulary, what), _tokenizer(vocabulary)
    cache.trim()
    merge, whole, found = library.model.tokenize, library.encode, []
    for word in words:
        known = cache[word]
        if known is None:
            if plain := PLAIN.fullmatch(word):
                stem, tail = plain.groups()
                stem = stem.lower() if fold else stem
                known = cache[stem]
                if known is None:
                    shown = stem.encode().decode("latin-1").translate(SHOWN)
                    known = cache[stem] = value([t.id for t in merge(shown)])
                if tail:
                    if cache[tail] is None:
                        cache[tail] = value(whole(tail, add_special_tokens=False).ids)
                    known = known + cache[tail]
            else:
                known = cache[word] = value(whole(word, add_special_tokens=False).ids)
        found.append(known)
    return found


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about SLICE_BYTES each; a longer text is a part by itself."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield texts[start:stop]
        start = stop


def _packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


def token_ids(texts: pa.Array, vocabulary: str) -> Iterator[bytes]:
    """The ids of each text as packed little-endian 32-bit numbers; NULL has none.

    For a vocabulary that drops white space and ignores case.
    """
    for part in slices(texts.fill_null("")):
        split = pc.ascii_split_whitespace(part)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        runs = pa.array(_values(distinct, vocabulary, "ids", _packed, fold=True), pa.large_binary())
        taken = runs.take(words.indices)
        ends = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1) if len(taken) else np.zeros(1, np.int64)
        data = memoryview(taken.buffers()[2] or b"")
        cuts = ends[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield bytes(data[a:b])


def token_counts(texts: pa.Array, vocabulary: str) -> np.ndarray:
    """The number of tokens of each text (NULL: 0), for a byte-level vocabulary that keeps white space.

    Such a vocabulary joins a single space to the word behind it.  Texts with other
    white space runs go to the library as they are.
    """
    found = [np.zeros(0, np.int64)]
    for part in slices(texts.fill_null("")):
        odd = pc.match_substring_regex(part, UNSAFE).to_numpy(zero_copy_only=False)
        # a line break is cut off the word before it and stays with the one behind it
        split = pc.split_pattern(pc.replace_substring(pc.if_else(pa.array(odd), "", part), "\n", " \n"), " ")
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False)
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        first = np.zeros(len(codes), bool)
        first[offsets[:-1]] = True
        spaced = [w if w[:1] == "\n" else " " + w for w in distinct.tolist()]
        counts = np.array(_values(spaced, vocabulary, "counts", len, fold=False), np.int64)[codes]
        bare, back = np.unique(codes[first], return_inverse=True)
        counts[first] = np.array(_values(distinct[bare].tolist(), vocabulary, "counts", len, fold=False), np.int64)[back]
        sums = np.add.reduceat(counts, offsets[:-1])
        for i in np.flatnonzero(odd).tolist():
            sums[i] = len(_tokenizer(vocabulary).encode(part[i].as_py(), add_special_tokens=False).ids)
        found.append(sums)
    return np.concatenate(found)
