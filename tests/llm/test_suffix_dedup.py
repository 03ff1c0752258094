"""Removal of repeated strings against plain counting of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from beatline.llm import suffix_dedup


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(int), prepend=0))
        out.append((bytes(b for b, g in zip(t, gone, strict=False) if not g), [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)]))
    return out


@pytest.mark.parametrize("strings", [[], [b""], [b"ab", b"a", b"ab", b"", b"abc", b"b", b"a\0", b"abd"]])
def test_blind_trie_sorts(strings):
    if not strings:
        return
    order, lengths = suffix_dedup.blind_trie_order(strings)
    assert [strings[i] for i in order] == sorted(strings)
    assert lengths[1:] == [suffix_dedup.common_length(strings[a], strings[b]) for a, b in zip(order, order[1:], strict=False)]


def test_deep_shallow_sorts_within_groups():
    draw = random.Random(5)
    strings = ["".join(draw.choices(["a" * 15, "b", "\0", "ab"], k=draw.randint(0, 9))).encode() for _ in range(500)]
    groups = np.array([draw.randint(-3, 3) for _ in strings])
    order, shared = suffix_dedup.deep_shallow_order(groups, strings)
    assert [(groups[i], strings[i]) for i in order] == sorted(zip(groups, strings, strict=True))
    for a, b, n in zip(order, order[1:], shared[1:], strict=False):
        assert n == (suffix_dedup.common_length(strings[a], strings[b]) if groups[a] == groups[b] else -1)


@pytest.mark.parametrize(("length", "most_sorted"), [(8, 100000), (9, 1), (50, 100000), (50, 3)])
def test_same_as_counting_all_strings(spark, length, most_sorted, monkeypatch):
    draw = random.Random(length)
    passages = ["".join(draw.choices("abcdé ", k=draw.randint(length // 2, 4 * length))) for _ in range(12)]
    texts = [None, "", "a", "a" * 5 * length, "ab" * length]
    for _ in range(80):
        parts = [draw.choice([draw.choice(passages), "".join(draw.choices("xyz漢", k=draw.randint(0, length)))]) for _ in range(draw.randint(1, 6))]
        texts.append("".join(part[draw.randint(0, 3) :] for part in parts))
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int, kept int").repartition(4)
    got = suffix_dedup.remove_repeats(docs, length=length, most_sorted=most_sorted)
    assert got.columns == ["doc_id", "text", "place", "kept", "removed"]
    rows = sorted(got.collect(), key=lambda r: r.doc_id)
    assert [(bytes(r.kept), [tuple(s) for s in r.removed]) for r in rows] == plain(texts, length)


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 1000)
    draw = random.Random(1)
    text = "".join(draw.choices("abcdef", k=9000))
    lengths = suffix_dedup.Lengths(100)
    parts = list(suffix_dedup.anchors(suffix_dedup.pa.array([text]), lengths))
    assert len(parts) > 5
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 100000)
    (whole,) = suffix_dedup.anchors(suffix_dedup.pa.array([text]), lengths)
    for name in ("place", "key", "context"):
        assert np.array_equal(np.concatenate([getattr(p, name) for p in parts]), getattr(whole, name))


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "abcdefgh"), (1, "12345678"), (1, "12345678"), (2, "abcdefghi"), (3, None)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, schema), length=8).collect()
    assert sorted(bytes(r.kept) for r in got) == [b"", b"", b"", b"", b"i"]
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], schema)).count() == 0
