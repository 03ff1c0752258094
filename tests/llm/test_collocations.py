"""Collocations against plain counting on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from beatline.llm.collocations import collocations


def plain(rows, top, least, percent=80):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    found = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    inner = set()
    for (lang, phrase), n in found.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                if 100 * n >= percent * counts[lang, phrase[i : i + size]]:
                    inner.add((lang, phrase[i : i + size]))
    out = {}
    for (lang, phrase), a in found.items():
        if (lang, phrase) not in inner:
            parts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    )


@pytest.mark.parametrize("top", [5, 40, 100000])
def test_same_as_plain_counting(spark, top):
    draw = random.Random(top)
    words = ["a", "B", "é", "the", "of", "new", "york", "ß", "x" * 60, "end.", "so,", "\n", "ok\t", "I"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(None, None), ("en", ""), ("fr", " \t"), ("und", "a a a a a a a")]
    for _ in range(400):
        text = " ".join(draw.choices(words, weights, k=draw.randint(1, 40)))
        rows.append((draw.choice(["en", "en", "de", None]), text.replace("of", "of the New York", draw.randint(0, 1))))
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    got = collocations(docs, top=top, least_count=8)
    assert sorted(map(tuple, got.collect())) == plain(rows, top, 8)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).collect() == []
