"""Quality of documents, learned from labelled ones by an additive model on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.llm.additive_model import AdditiveModel
from barlake.llm.labelled import labelled_texts
from barlake.llm.repetition import covered, repeated_starts
from barlake.llm.words import split_words, text_numbers, text_slices

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3

# Characters counted per text, as a share of its word characters.
CHARACTERS = {
    "symbols": r"[#*$%&|<>@^~_\\{}\[\]]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{Nd}",
    "exclamations": r"[!?]",
    "stops": r"[.,;:]",
    "letters": r"\p{L}",
}


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a text without words has zeros."""
    words = split_words(texts)
    n = np.diff(words.bounds)
    owner = text_numbers(words.bounds)
    total = len(owner)
    size = np.maximum(n, 1)

    def per_text(values):
        return np.diff(np.concatenate(([0], np.cumsum(values)))[words.bounds])

    def of_words(values):
        return per_text(values.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes])

    chars = of_words(pc.utf8_length(words.vocabulary))
    length = np.maximum(chars, 1)
    columns = [np.log1p(n), chars / size]
    columns += [of_words(pc.count_substring_regex(words.vocabulary, p)) / length for p in CHARACTERS.values()]
    # Words that end like a sentence, hold no letter, or are written in capitals.
    for pattern in (r"[.!?]$", r"^\P{L}+$", r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$", r"[^\p{L}\p{Nd}.,;:'\"-]$"):
        columns.append(of_words(pc.match_substring_regex(words.vocabulary, pattern)) / size)
    same = np.zeros(total, bool)
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    columns.append(per_text(same) / size)
    distinct = np.unique(owner * (len(words.vocabulary) + 1) + words.codes) // (len(words.vocabulary) + 1)
    columns.append(np.bincount(distinct, minlength=len(n)) / size)
    for ngram, places, _ in repeated_starts(words, [2, 4]):
        columns.append(per_text(covered(places, ngram, total)) / size)
    columns.append(pc.count_substring(texts, "\n").to_numpy(zero_copy_only=False) / size)
    return np.column_stack(columns).astype(np.float64)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Learn ``labels.quality`` from a random sample of at most ``max_rows`` labelled documents.

    Without usable labels, every text scores one half.
    """

    def measure(batches):
        for batch, texts in text_slices(batches):
            rows = text_statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "features"]
            )

    sample = labelled_texts(docs, labels, "quality", max_rows)
    rows = sample.mapInArrow(measure, "label int, features array<double>").toArrow()
    features = rows.column("features").combine_chunks()
    width = text_statistics(pa.array([""])).shape[1]
    return AdditiveModel(
        features.flatten().to_numpy().reshape(-1, width), rows.column("label").to_numpy().astype(float)
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``score``, the probability that the quality label is 1.

    Only the text counts.  Null and empty texts score alike, as texts without words.  A
    column ``score`` of the input is replaced.
    """

    def score(batches):
        for batch, texts in text_slices(batches):
            scores = pa.array(model.score(text_statistics(texts)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    rows = docs.drop("score")
    return rows.mapInArrow(score, rows.withColumn("score", rows["doc_id"].cast("double")).schema)
