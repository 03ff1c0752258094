"""Vector groups against all pairs, and the BPE codec against a public encoder."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from beatline.llm import bpe, vector_dedup


def test_near_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((40, 64))
    near = np.concatenate([base + draw.standard_normal((40, 64)) * s for s in (0, 0.1, 0.2, 0.3, 0.6)]).astype(np.float32)
    unit = near.astype(float) / np.linalg.norm(near.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [(1000, None), (1001, []), (1002, [0.0] * 64), (1003, [float("nan")] + [1.0] * 63), (1004, [None, 1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + odd + [(None, near[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in vector_dedup.near_vectors(vectors).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links <= n for i, n in enumerate(linked))
    assert sum(got[i].n_links for i in range(len(near))) >= 0.9 * linked.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert got[None].n_links == 0 and got[None].component_id is None
    assert vector_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_outlines_tell_unrelated_vectors_apart():
    draw = np.random.default_rng(2)
    one = draw.standard_normal((20_000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across = draw.standard_normal(one.shape)
    across -= (across * one).sum(axis=1, keepdims=True) * one
    across /= np.linalg.norm(across, axis=1, keepdims=True)

    def alike(cosine):
        other = cosine * one + np.sqrt(1 - cosine**2) * across
        differing = np.bitwise_count(vector_dedup.outlines(one).view(np.uint64) ^ vector_dedup.outlines(other).view(np.uint64)).sum(axis=1)
        return (differing <= vector_dedup.outline_limit(0.9)).mean()

    assert alike(0.9) > 0.999
    # Vectors that share a filter by chance have a cosine of about 0.2.
    assert alike(0.2) < 0.01


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS)


PARTS = ["a", "th", "ing", " ", "  ", "\n", "é", "ß", "漢字", "1", "'s", "!", "🙂", " THE", "\t", "ation", "\x85", "　", "\r\n", "²"]


def test_same_ids_as_the_public_encoder(ranks_path):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(ranks_path)
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, draw = bpe.TextCodec(ranks), random.Random(1)
    texts = ["", "a" * 5000, *("".join(draw.choices(PARTS, k=draw.randint(1, 15))) for _ in range(3000))]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == public.encode_ordinary(text)
        assert codec.decode(ids) == text.encode("utf-8")


def test_edits_give_what_a_fresh_encoding_gives(ranks_path):
    vocabulary, draw = bpe.Vocabulary(bpe.read_ranks(ranks_path)), random.Random(2)
    for _ in range(100):
        data = bytes(draw.choices(b"abething ", k=draw.randint(0, 200)))
        start = draw.randint(0, len(data))
        end, new = draw.randint(start, len(data)), bytes(draw.choices(b"abethi", k=draw.randint(0, 4)))
        changed = bpe.PrefixEncoding(vocabulary, data)
        changed.replace(start, end, new)
        changed.append(b"the end")
        assert changed.ids() == bpe.PrefixEncoding(vocabulary, data[:start] + new + data[end:] + b"the end").ids()


def test_few_lookups_per_byte(ranks_path):
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    ranks = Counted(bpe.read_ranks(ranks_path))
    vocabulary, data = bpe.Vocabulary(ranks), bytes(random.Random(4).choices(b"etaoinshrdlu", k=5000))
    bpe.PrefixEncoding(vocabulary, data)
    ranks.lookups = 0  # from here on, all token pairs are known
    bpe.PrefixEncoding(vocabulary, data)
    assert ranks.lookups < 3 * len(data)


def test_round_trip_on_spark(spark, ranks_path):
    rows = [(1, None, 0), (2, "", 0), (3, "Hello  world\n🙂", 0), (3, "Hello  world\n🙂", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded int")
    coded = bpe.encoded(docs, ranks_path)
    assert coded.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert coded.where(F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).count() == 4
    assert bpe.encoded(docs.limit(0), ranks_path).count() == 0
