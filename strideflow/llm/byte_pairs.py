"""Byte-level BPE with a given vocabulary: encoding and decoding of whole text batches.

Texts are cut at single spaces, where pre-tokens always end, and every distinct
piece of a batch is split and merged once. Merging follows a contiguous rank
array: each short word is a row of parts beside a row with the merge rank of every
adjacent pair; the lowest rank is found by a scan, its boundary is deleted, and the
two neighbouring ranks are looked up again. All words of a batch take such a step
together in NumPy. Words over LONG bytes, where repeated scans would be quadratic,
keep their ranks in a heap instead and give the same tokens.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from strideflow.llm.words import slices, text_buffer

#: Longest word that is merged by scanning.
LONG = 96
#: Bytes of text whose distinct pieces are encoded together.
BATCH_BYTES = 16 << 20
_NONE = np.iinfo(np.int32).max
#: The published split pattern of byte-level BPE vocabularies.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space before one of these bytes may stand inside a run of white space.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


class Encoded(NamedTuple):
    """Tokens of consecutive texts: text i has ids[bounds[i]:bounds[i + 1]]."""

    ids: np.ndarray
    bounds: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary's strings: printable
    bytes for themselves, the others for the characters from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class BytePairVocabulary:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, text: str):
        spec = json.loads(text)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" \
                or spec["pre_tokenizer"].get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("not a byte-level BPE vocabulary without normalizer and prefix space")
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        strings = {i: bytes(letters[c] for c in s) for s, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec.get("added_tokens", [])):
            raise ValueError("special tokens that absorb white space are not supported")
        strings |= {i: s.encode() for s, i in self.special.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self._byte_id = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self._rank = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._rank]

    # Merging -----------------------------------------------------------------

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens; _NONE where the pair does not merge."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where((self._keys[at] == key) & (left >= 0) & (right >= 0), self._rank[at], _NONE)

    def _merge_short(self, parts: np.ndarray) -> np.ndarray:
        """Merge rows of byte tokens, padded with -1, as far as the ranks allow."""
        ranks = np.full(parts.shape, _NONE, np.int32)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        done, rows, columns = parts, np.arange(len(parts)), np.arange(parts.shape[1])
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            if (ended := lowest == _NONE).any():
                done[rows[ended]] = parts[ended]
                rows, parts, ranks, at, lowest = (x[~ended] for x in (rows, parts, ranks, at, lowest))
                if not len(rows):
                    break
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            own = np.arange(len(rows))
            parts, ranks = np.take_along_axis(parts, source, 1), np.take_along_axis(ranks, source, 1)
            parts[:, -1], ranks[:, -1] = -1, _NONE
            parts[own, at] = self._merged[lowest]
            ranks[own, at] = self._ranks(parts[own, at], parts[own, np.minimum(at + 1, len(columns) - 1)])
            back = own[at > 0]
            before = at[back] - 1
            ranks[back, before] = self._ranks(parts[back, before], parts[back, before + 1])
        return done

    def _merge_long(self, word: bytes) -> np.ndarray:
        ids = self._byte_id[np.frombuffer(word, np.uint8)]
        following, previous = np.arange(1, len(ids) + 1).tolist(), np.arange(-1, len(ids) - 1).tolist()
        first = self._ranks(ids[:-1], ids[1:])
        heap = [(r, i, a, b) for i, (r, a, b) in enumerate(zip(first.tolist(), ids[:-1].tolist(), ids[1:].tolist()))
                if r != _NONE]
        heapq.heapify(heap)
        ids = ids.tolist()
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = following[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], following[i] = int(self._merged[rank]), -1, following[j]
            if following[i] < len(ids):
                previous[following[i]] = i
            for a, b in ((previous[i], i), (i, following[i])):
                if a >= 0 and b < len(ids):
                    pair = ids[a], ids[b]
                    if pair not in known:
                        known[pair] = int(self._ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
                    if known[pair] != _NONE:
                        heapq.heappush(heap, (known[pair], a, *pair))
        ids = np.array(ids, np.int32)
        return ids[ids >= 0]

    def merge(self, words: list[bytes]) -> Encoded:
        """Tokens of words that are encoded each on its own."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum(lengths) - lengths
        counts, found = np.zeros(len(words), np.int64), []
        low = 0
        for high in (4, 6, 8, 10, 12, 16, 24, 40, LONG):
            own = np.flatnonzero((lengths > low) & (lengths <= high))
            for some in np.array_split(own, len(own) // 100_000 + 1) if len(own) else ():
                parts = np.full((len(some), high), -1, np.int32)
                parts[np.repeat(np.arange(len(some)), lengths[some]), ragged(np.zeros(len(some), np.int64), lengths[some])] \
                    = self._byte_id[data[ragged(starts[some], lengths[some])]]
                parts = self._merge_short(parts)
                counts[some] = (parts >= 0).sum(axis=1)
                found.append((some, parts[parts >= 0]))
            low = high
        for i in np.flatnonzero(lengths > LONG):
            ids = self._merge_long(words[i])
            counts[i] = len(ids)
            found.append((np.array([i]), ids))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        ids = np.zeros(bounds[-1], np.int32)
        for some, tokens in found:
            ids[ragged(bounds[some], counts[some])] = tokens
        return Encoded(ids, bounds)

    # Texts -------------------------------------------------------------------

    def pieces(self, column: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Distinct pieces of the texts, each text's pieces as indices into them, and bounds.

        Texts are cut before every space that a pre-token starts with, and around
        special strings. Null counts as an empty text."""
        data, offsets = text_buffer(column)
        for first, last in slices(offsets, BATCH_BYTES):
            low, high = int(offsets[first]), int(offsets[last])
            part, own = data[low:high], offsets[first:last + 1] - low
            cut = part == 32
            cut[:-1] &= ~_MAY_BE_SPACE[part[1:]]
            cut[-1:] = False
            cut[own[:-1][own[:-1] < len(part)]] = True
            whole = part.tobytes() if self.special else b""
            for text in map(str.encode, self.special):
                at = whole.find(text)
                while at >= 0:
                    end = at + len(text)
                    if np.searchsorted(own, at, side="right") == np.searchsorted(own, end - 1, side="right"):
                        cut[at:end] = False
                        cut[at] = True
                        cut[end:end + 1] = True
                        at = whole.find(text, end)
                    else:
                        at = whole.find(text, at + 1)
            starts = np.flatnonzero(cut)
            ends = np.append(starts, len(part)).astype(np.int32 if len(part) < 1 << 31 else np.int64)
            kind = pa.string() if ends.dtype == np.int32 else pa.large_string()
            array = pa.Array.from_buffers(kind, len(starts), [None, pa.py_buffer(ends), pa.py_buffer(part)])
            coded = array.dictionary_encode()
            yield coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, own)

    def pretokens(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Distinct pre-tokens of the pieces, each piece's as indices into them, and bounds."""
        split, special = PATTERN.findall, self.special
        found, counts = [], np.ones(len(pieces), np.int64)
        for i, piece in enumerate(pieces.to_pylist()):
            if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()) or piece in special:
                found.append(piece)
            else:
                found.extend(own := split(piece))
                counts[i] = len(own)
        coded = pa.array(found, pa.large_string()).dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)])

    def encode_words(self, words: pa.Array) -> Encoded:
        """Tokens of pre-tokens; a special string is its own token."""
        texts = words.cast(pa.large_binary()).to_pylist()
        if not (special := {s.encode(): i for s, i in self.special.items()}).keys() & set(texts):
            return self.merge(texts)
        ids, bounds = self.merge([b"\x00" if t in special else t for t in texts])
        ids = ids.copy()
        for i, t in enumerate(texts):
            if t in special:
                ids[bounds[i]] = special[t]
        return Encoded(ids, bounds)

    def encode(self, column: pa.Array) -> Iterator[Encoded]:
        """Tokens of every text of a column, in consecutive groups of texts."""
        for pieces, index, bounds in self.pieces(column):
            words, of_piece, piece_bounds = self.pretokens(pieces)
            ids, word_bounds = self.encode_words(words)
            # From words to pieces, then from pieces to texts.
            for own, own_bounds in ((of_piece, piece_bounds), (index, bounds)):
                counts = np.diff(word_bounds)[own]
                ids = ids[ragged(word_bounds[own], counts)]
                word_bounds = np.concatenate([[0], np.cumsum(counts)])[own_bounds]
            yield Encoded(ids, word_bounds)

    def decode(self, encoded: Encoded) -> list[str]:
        """The texts that tokens stand for; invalid bytes become replacement characters."""
        if not hasattr(self, "_table"):
            self._table = pa.array(self.strings, pa.large_binary())
        joined = self._table.take(pa.array(encoded.ids))
        at = np.frombuffer(joined.buffers()[1], np.int64)[:len(joined) + 1][encoded.bounds] if len(joined) \
            else np.zeros(len(encoded.bounds), np.int64)
        data = memoryview(joined.buffers()[2] or b"")
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist())]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_table"}


def read_vocabulary(path: str) -> BytePairVocabulary:
    """Read a vocabulary file; jobs read it once and broadcast it (a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return BytePairVocabulary(file.read())
