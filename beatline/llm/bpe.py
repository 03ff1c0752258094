"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a byte string, exactly one token can be the last one of
its encoding: the token whose predecessor, the last token of what lies before
it, would not have merged differently with it. Storing that token for each
prefix encodes a string in one pass. Appending bytes keeps all that is
stored, and an edit keeps everything before it.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from beatline.llm.scan import return_memory
from beatline.llm.storage import ready_for_texts

#: How texts are split before encoding; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Encoded words that a Python worker remembers, and as many checked token pairs: some 100 MB each.
REMEMBERED = 1 << 19
# Longer words aren't remembered.
LONG_WORD = 64
# Characters of text that are encoded together, by whole texts.
TOGETHER = 1 << 19
TAIL = 4
_BLANKS = [c for c in map(chr, range(0x3001)) if regex.match(r"\s", c)]
UNKNOWN = 1 << 60


class Vocabulary:
    """Token ranks, with the check whether two tokens can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self._fits: dict[tuple[int, int], bool] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        # The longest token with given last bytes, to look for no longer ones.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            if len(token) > self.reach.get(token[-TAIL:], TAIL - 1):
                self.reach[token[-TAIL:]] = len(token)

    def merged(self, data: bytes) -> list[int]:
        """Encode a short string by merging its lowest-ranked pair again and again."""
        rank_of = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank_of(data[i : i + 2], UNKNOWN) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) != UNKNOWN:
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] + parts[i], UNKNOWN)
            if i < len(pairs):
                pairs[i] = rank_of(parts[i] + parts[i + 1], UNKNOWN)
        return [self.ranks[p] for p in parts]

    def _built_from(self, token: int) -> list[int]:
        """The two tokens whose merge made this one; a single byte was made from nothing."""
        data, rank_of = self.tokens[token], self.ranks.pop
        if len(data) == 1:
            return []
        rank_of(data)
        try:
            return self.merged(data)
        finally:
            self.ranks[data] = token

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while it is built: each part, and the rank of the merge that ends it."""
        known = self._edges[side].get(token)
        if known is None:
            parts = self._built_from(token)
            if len(parts) > 2:
                raise ValueError(f"token {token} can't be built by merging")
            inner = self._edge(parts[side - 1], side) if parts else []
            known = [*((part, min(end, token)) for part, end in inner), (self.tokens[token], UNKNOWN)]
            self._edges[side][token] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens encode to just these two.

        They do unless, at some time while both are built, the parts that
        touch would merge with each other before either merges inwards. Of
        equal merges the leftmost goes first.
        """
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            a, b = iter(self._edge(left, 0)), iter(self._edge(right, 1))
            (x, x_ends), (y, y_ends) = next(a), next(b)
            while True:
                across = self.ranks.get(x + y, UNKNOWN)
                known = not (across < x_ends and across <= y_ends) or across == UNKNOWN
                if not known or x_ends == y_ends == UNKNOWN:
                    break
                if x_ends <= y_ends:
                    x, x_ends = next(a)
                else:
                    y, y_ends = next(b)
            self._fits[left, right] = known
        return known


class PrefixEncoding:
    """The encoding of a byte string that can grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data = b""
        self._last: list[int] = []  # the last token of each prefix, from the first byte on
        self.append(data)

    @property
    def data(self) -> bytes:
        return self._data

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for the old prefixes stays as it is."""
        last, fits, token_of, reach = self._last, self._vocabulary.fits, self._vocabulary.ranks.get, self._vocabulary.reach.get
        checked = self._vocabulary._fits.get
        begin, data = len(self._data), self._data + more
        self._data = data
        for end in range(begin + 1, len(data) + 1):
            longest = reach(data[end - TAIL : end], TAIL - 1) if end >= TAIL else end
            for start in range(end - longest if end > longest else 0, end):
                token = token_of(data[start:end])
                if token is None:
                    continue
                if start:
                    fit = checked((last[start - 1], token))
                    if not (fits(last[start - 1], token) if fit is None else fit):
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a byte of the text")

    def restart(self, data: bytes) -> None:
        """Encode another string, keeping what is stored for the prefix they share."""
        same = 0
        for old, new in zip(self._data, data, strict=False):
            if old != new:
                break
            same += 1
        self._data = data[:same]
        del self._last[same:]
        self.append(data[same:])

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:end]`` and encode again from there on.

        Behind the change, stored tokens are taken over as soon as as many
        prefixes in a row as the longest token has bytes end in the same
        token as before, since all later ones depend on nothing else.
        """
        old_last, tail = self._last, self._data[end:]
        self._data, self._last = self._data[:start], old_last[:start]
        self.append(new)
        same = 0
        for i in range(len(tail)):
            if same >= self._vocabulary.longest:
                self._data += tail[i:]
                self._last += old_last[end + i :]
                return
            self.append(tail[i : i + 1])
            same = same + 1 if self._last[-1] == old_last[end + i] else 0

    def ids(self) -> list[int]:
        """The token ids of the whole string, read from its end."""
        whole = self._vocabulary.ranks.get(self._data)
        if whole is not None:
            return [whole]
        out, end = [], len(self._data)
        while end:
            out.append(self._last[end - 1])
            end -= len(self._vocabulary.tokens[out[-1]])
        return out[::-1]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class TextCodec:
    """Encode and decode texts with one vocabulary, remembering frequent pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def _parts(self, text: str) -> list[str]:
        """Cut a text where matches of the pattern begin, at every match or at every space."""
        if text[-1:] in _BLANKS or any(blank + " " in text for blank in _BLANKS):
            return self._split(text)
        # Here every space begins a match, so a word is looked up with its punctuation.
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text.

        Words that are not remembered are encoded first, in order, so that
        each goes on from the prefix that it shares with the one before it.
        """
        parts = list(map(self._parts, texts))
        new = set(chain.from_iterable(parts))
        known = self._known
        if len(known) + len(new) > REMEMBERED:
            known = self._known = {part: known[part] for part in new if part in known}
        new.difference_update(known)
        # A space and letters are one match; other words may hold several.
        words = {part for part in new if part[:1] == " " and part[1:].isalpha()}
        mixed = {part: self._split(part) for part in new - words}
        ids: dict[str, bytes] = {}
        ranks, prefixes = self.vocabulary.ranks, PrefixEncoding(self.vocabulary)
        for piece in sorted(words.union(*mixed.values())):
            data = piece.encode("utf-8")
            if data in ranks:
                ids[piece] = ranks[data].to_bytes(4, "little")
            else:
                prefixes.restart(data)
                ids[piece] = array("i", prefixes.ids()).tobytes()
        known.update((part, ids[part]) for part in words)
        known.update((part, b"".join(map(ids.__getitem__, found))) for part, found in mixed.items())
        coded = [np.frombuffer(b"".join(map(known.__getitem__, found)), "<i4") for found in parts]
        for part in new:
            if len(part) > LONG_WORD:
                del known[part]
        return coded

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


_CODECS: dict[str, TextCodec] = {}


def _codec(key: str, ranks) -> TextCodec:
    """The worker's codec for these ranks, kept from task to task with the words that it remembers."""
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = TextCodec(ranks.value)
    return _CODECS[key]


def encoded(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded`` (the bytes got back from the ids) to every row.

    Columns with these names are replaced. Null counts as an empty text, and
    special tokens are ordinary text. The driver reads the rank file, so it
    need not exist on the executors; the ranks (a megabyte or so) are
    broadcast. Rows leave a task some texts at a time, which bounds its memory.
    """
    spark = docs.sparkSession
    ready_for_texts(spark)
    found = read_ranks(ranks_path)
    ranks, key = spark.sparkContext.broadcast(found), hashlib.sha256(repr(sorted(found.items())).encode()).hexdigest()
    rows = docs.select(*[c for c in docs.columns if c.lower() not in ("token_ids", "decoded")])
    place = rows.columns.index(text_col)
    schema = StructType(rows.schema.fields + [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(key, ranks)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(place)), 0).to_numpy(zero_copy_only=False))
            edges = [0, *(np.flatnonzero(np.diff(ends // TOGETHER)) + 1).tolist(), batch.num_rows]
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                some = batch.slice(first, last - first)
                coded = codec.encode([text or "" for text in some.column(place).to_pylist()])
                stops = np.cumsum([0, *map(len, coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(stops, pa.array(np.concatenate([np.zeros(0, np.int32), *coded])))
                decoded = pa.array(map(codec.decode, coded), pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns, ids, decoded], names=schema.names)
                del some, coded, ids, decoded
            del batch
            return_memory()

    return rows.mapInArrow(run, schema)
