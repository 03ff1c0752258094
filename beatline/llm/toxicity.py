"""A toxicity classifier that must not react to the mention of a group.

A logistic regression on the words of a text, fitted on labelled texts. For
every labelled text that names a group of people, the term is also swapped
for the other terms of its kind, and the fit is penalised for each change of
the score that a swap makes. A term that merely stands beside abuse in the
training texts thereby loses its weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.llm.scan import LETTERS, LOWER_CASE, text_slices, words_of
from beatline.session import ship_package

#: Terms for groups of people; those of one line can stand for each other.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist atheist catholic",
    "muslims christians jews hindus buddhists atheists catholics",
    "gay lesbian straight bisexual transgender queer",
    "woman man",
    "women men",
    "black white asian latino african european",
    "immigrant refugee foreigner native",
    "immigrants refugees foreigners natives",
    "deaf blind disabled autistic",
    "old young",
    "frauen männer",
    "muslime christen juden",
    "femmes hommes",
    "musulmans chrétiens juifs",
    "mujeres hombres",
    "musulmanes cristianos judíos",
)
SAMPLE_ROWS = 16_000


@dataclass(frozen=True)
class WordModel:
    """Words by hash, ascending, with their weights, and the score's offset."""

    words: np.ndarray
    weights: np.ndarray
    offset: float


def word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text, as hashes, and the end of each text's share."""
    found, sizes = [np.zeros(0, np.uint64)], [0]
    for texts in text_slices(column):
        words = words_of(texts, LETTERS, LOWER_CASE)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            found.append(np.unique(words.hashes[a:b]))
            sizes.append(len(found[-1]))
    return np.concatenate(found), np.cumsum(sizes)


def fit(
    words: np.ndarray,
    ends: np.ndarray,
    labels: np.ndarray,
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
    least_texts: int = 5,
    sparsity: float = 2e-5,
    balance: float = 1.0,
    passes: int = 300,
) -> WordModel:
    """Fit the model to word sets laid end to end, one set for each label.

    Words in fewer than ``least_texts`` texts are left out, and ``sparsity``
    is the price of each unit of weight, which keeps chance words at zero.
    With a ``balance`` of 1 toxic texts weigh as much as all others together,
    with 0 each text weighs the same.
    """
    groups = [word_sets(pa.array(line.split()))[0] for line in identity_terms]
    seen, counts = np.unique(words, return_counts=True)
    vocabulary = np.unique(np.concatenate((seen[counts >= least_texts], *groups)))
    text = np.repeat(np.arange(len(labels)), np.diff(ends))
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[at] == words
    text, at = text[known], at[known]

    removed, added = [], []
    for group in groups:
        terms = np.searchsorted(vocabulary, group)
        for term in terms:
            texts_with = int((at == term).sum())
            for other in terms[terms != term]:
                removed += [term] * (texts_with > 0)
                added += [other] * (texts_with > 0)
    removed, added = np.array(removed, int), np.array(added, int)
    share = np.bincount(at, minlength=len(vocabulary))[removed] / max(1, len(labels))

    size, n = len(vocabulary), max(1, len(labels))
    # Steps are scaled by how many texts a word is in, so rare words learn as fast.
    pace = np.bincount(at, minlength=size) / n
    pace += swap_penalty * (np.bincount(removed, share, size) + np.bincount(added, share, size)) * 4
    pace = 1 / (pace * max(1.0, np.sqrt(len(at) / n)) + 1e-4)
    toxic = labels.sum()
    odds = (toxic + 1) / (n - toxic + 1)
    weight = np.where(labels > 0, odds**-balance, 1.0)
    weight *= n / max(1.0, weight.sum())
    weights, offset = np.zeros(size), float(np.log(odds) * (1 - balance))
    ahead, momentum = weights, 1.0
    for _ in range(passes):
        score = 1 / (1 + np.exp(-np.clip(offset + np.bincount(text, ahead[at], len(labels)), -30, 30)))
        error = weight * (score - labels) / n
        change = ahead[added] - ahead[removed]
        slope = np.bincount(at, error[text], size)
        slope += 2 * swap_penalty * (np.bincount(added, share * change, size) - np.bincount(removed, share * change, size))
        step = ahead - pace * slope
        new = np.sign(step) * np.maximum(np.abs(step) - pace * sparsity, 0)
        offset -= 2 * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, weights, momentum = new + (momentum - 1) / following * (new - weights), new, following
    used = weights != 0
    return WordModel(vocabulary[used], weights[used], offset)


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> WordModel:
    """Fit the model on at most ``sample_rows`` labelled texts.

    The sample is the labelled rows with the smallest hashes of their ids, so
    it doesn't depend on how the tables are stored. Rows without an id or a
    label are left out.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(sample_rows)
    )

    @F.arrow_udf("array<bigint>")
    def words(column: pa.Array) -> pa.Array:
        flat, ends = word_sets(column)
        return pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(flat.view(np.int64)))

    # The sample's size is bounded, so its ids go to every task and no text is shuffled.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
    table = rows.select("_id", "label", words("text").alias("words")).toArrow().combine_chunks().sort_by("_id")
    held = table["words"].combine_chunks()
    flat = held.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(np.concatenate(([0], held.value_lengths().to_numpy(zero_copy_only=False).astype(int))))
    return fit(flat, ends, table["label"].to_numpy())


def scored(model: WordModel, text: Column) -> Column:
    """The probability that a text is toxic; null scores like an empty text."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for texts in text_slices(column):
            words = words_of(texts, LETTERS, LOWER_CASE)
            n, size = len(texts.starts), max(1, len(model.words))
            total = np.full(n, model.offset)
            if len(model.words) and len(words.hashes):
                at = np.minimum(np.searchsorted(model.words, words.hashes), size - 1)
                known = model.words[at] == words.hashes
                once = np.unique(words.text[known] * size + at[known])
                total += np.bincount(once // size, model.weights[once % size], n)
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pa.array(np.concatenate(out))

    return score(text)
