"""Toxicity of documents by weak supervision.

Voters are word stems that labelled toxic texts share and others lack, lists of insults,
and patterns of shouting.  A generative model weighs them into posterior labels, and a
linear classifier learned from these scores every text.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.label_model import LabelModel, LinearClassifier
from barlake.llm.labelled import labelled_texts, random_rows
from barlake.llm.words import split_words, text_numbers, text_slices
from barlake.session import cut_lineage

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7
# How much a posterior label counts in the classifier, next to a known one.
POSTERIOR_TRUST = 0.3
MAX_STEMS = 300
STEM_LETTERS = range(3, 8)
# Least number of toxic texts with a stem, and their least share of all toxic texts.
MIN_TOXIC_TEXTS = 4
MIN_TOXIC_SHARE = 0.01
# Least share of toxic texts among the labelled texts with a stem.
MIN_STEM_PRECISION = 0.9

# Common insults, one voter per language.
INSULTS = {
    "en": "clown disgusting dumb fool garbage idiot loser moron pathetic scum stupid trash ugly worthless",
    "de": "abschaum blöd dumm dummkopf hässlich idiot müll trottel versager wertlos widerlich",
    "fr": "abruti bouffon crétin débile idiot imbécile minable moche ordure pathétique stupide",
    "es": "asqueroso basura escoria estúpido feo idiota imbécil inútil patético payaso perdedor tonto",
}
PATTERNS = (r"!{2,}", r"\p{Lu}{4,}(\s+\p{Lu}{4,}){2,}", r"\p{L}\*{2,}\p{L}")
EDGES = " .,;:!?\"'()[]{}<>#*$%&|-_/"


def plain_words(vocabulary: pa.Array) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(vocabulary), EDGES).to_pylist()


def stems(word: str) -> list[str]:
    """The word's beginnings, and the whole word marked as such."""
    return [*(word[:n] for n in STEM_LETTERS if n <= len(word)), word + "$"]


def telling_stems(texts: DataFrame, most: int = MAX_STEMS) -> list[str]:
    """Stems found almost only in toxic texts, those in most texts first.

    ``texts`` has ``text`` and ``label``.  Where a shorter beginning of a word tells as
    much, the longer ones are left out.
    """

    def count_stems(batches):
        for batch, part in text_slices(batches):
            words = split_words(part)
            per_word = [stems(w) for w in plain_words(words.vocabulary)]
            # The empty stem counts all texts.
            found, toxic = Counter(), Counter()
            for i, label in enumerate(batch.column("label").to_pylist()):
                codes = np.unique(words.codes[words.bounds[i] : words.bounds[i + 1]]).tolist()
                in_text = {"", *chain.from_iterable(map(per_word.__getitem__, codes))}
                found.update(in_text)
                if label:
                    toxic.update(in_text)
            counts = [list(found), [toxic[s] for s in found], list(found.values())]
            kinds = (pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(counts, kinds, strict=True)], ["stem", "toxic", "texts"]
            )

    counted = texts.mapInArrow(count_stems, "stem string, toxic bigint, texts bigint").groupBy("stem")
    counted = counted.agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    counted = cut_lineage(counted.where(F.col("toxic") >= MIN_TOXIC_TEXTS), "stems")
    everything = counted.where("stem = ''").first()
    least = MIN_TOXIC_SHARE * everything["toxic"] if everything else 0
    telling = counted.where(f"stem <> '' AND toxic >= {least} AND toxic >= {MIN_STEM_PRECISION} * texts")
    shorter = telling.select(F.col("stem").alias("beginning"))
    longest_beginning = F.expr("substring(stem, 1, length(stem) - 1)")
    kept = telling.join(shorter, longest_beginning == F.col("beginning"), "left_anti")
    return [r["stem"] for r in kept.orderBy(F.desc("toxic"), "stem").limit(most).collect()]


def count_votes(texts: pa.Array, voters: dict[str, int]) -> np.ndarray:
    """How often each voter's stem, list or pattern occurs in each text."""
    words = split_words(texts)
    lists = {w: i for i, line in enumerate(INSULTS.values()) for w in line.split()}
    matches = [
        [*(voters[s] for s in stems(w) if s in voters), *([len(voters) + lists[w]] if w in lists else [])]
        for w in plain_words(words.vocabulary)
    ]
    votes = np.zeros((len(texts), number_of_voters(voters)))
    sizes = np.fromiter(map(len, matches), np.int64, len(matches))
    marked = np.flatnonzero(sizes[words.codes] > 0)
    owner = text_numbers(words.bounds)[marked]
    for row, code in zip(owner, words.codes[marked], strict=True):
        votes[row, matches[code]] += 1
    for i, pattern in enumerate(PATTERNS, len(voters) + len(INSULTS)):
        votes[:, i] = pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    # The last voter marks texts without a telling word.
    votes[:, -1] = votes[:, : len(voters) + len(INSULTS)].sum(axis=1) == 0
    return votes


def number_of_voters(voters: dict[str, int]) -> int:
    return len(voters) + len(INSULTS) + len(PATTERNS) + 1


class ToxicityModel:
    """Voters and the classifier that weighs how often each is found."""

    def __init__(self, voters: dict[str, int], votes: np.ndarray, known: np.ndarray):
        self.voters = voters
        self.label_model = LabelModel((votes > 0).astype(float), known)
        trust = np.where(known >= 0, 1.0, POSTERIOR_TRUST)
        self.classifier = LinearClassifier(self._features(votes), self.label_model.labels, trust)

    @staticmethod
    def _features(votes: np.ndarray) -> np.ndarray:
        # Besides each voter, the number of different voters and of all their matches.
        return np.column_stack([votes > 0, np.log1p((votes > 0).sum(axis=1)), np.log1p(votes.sum(axis=1))]).astype(float)

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.classifier.score(self._features(count_votes(texts, self.voters)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``max_rows`` documents with ``labels.toxic`` and as many without a label."""
    known = labelled_texts(docs, labels, "toxic", max_rows)
    voters = {stem: i for i, stem in enumerate(telling_stems(known))}
    others = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    sample = F.broadcast(random_rows(others, max_rows).distinct())
    unknown = docs.select("doc_id", "text").join(sample, "doc_id").select("text", F.lit(-1).alias("label"))

    def vote(batches):
        for batch, texts in text_slices(batches):
            votes = pa.array(list(count_votes(texts, voters)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), votes], ["label", "votes"])

    rows = known.union(unknown).mapInArrow(vote, "label int, votes array<double>").toArrow()
    votes = rows.column("votes").combine_chunks().flatten().to_numpy().reshape(-1, number_of_voters(voters))
    return ToxicityModel(voters, votes, rows.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every row.

    Only the text counts; null and empty texts score alike.
    """

    def score(batches):
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(model.score(texts))], ["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
