"""Quality rule on repetition: how much of a text lies in n-grams and lines seen before.

Words get random 64-bit values, and a rolling hash extends the hash of n words to n + 1
with one multiplication.  An n-gram can only repeat where its first n - 1 words repeat,
so each longer length looks at the few places that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.llm.words import Words, mix64, split_words, text_numbers, text_slices

# Largest share of word characters allowed inside repeated n-grams, per n-gram length.
MAX_NGRAM_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of word characters allowed in lines that repeat an earlier line.
MAX_LINE_COVERAGE = 0.20
MIN_WORDS = 50
REPEATED_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"

RULES = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, line_coverage double, "
    "ngram_coverage map<int, double>"
)


def repeated_starts(words: Words, lengths: list[int]):
    """For each n-gram length in rising order: the length, the places where an n-gram starts
    that is found twice or more in its text, and which of these are not its first."""
    owner = text_numbers(words.bounds)
    values = mix64(words.codes + 1)
    end = words.bounds[1:][owner]
    places = np.arange(len(owner))
    rolling = mix64(owner + len(values) + 1)
    done = 0
    for length in lengths:
        fits = places + length <= end[places]
        places, rolling = places[fits], rolling[fits]
        for i in range(done, length):
            rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + values[places + i]
        done = length
        order = np.argsort(mix64(rolling), kind="stable")
        ordered = rolling[order]
        same = ordered[1:] == ordered[:-1]
        again = np.zeros(len(order), bool)
        found = np.zeros(len(order), bool)
        again[order[1:]] = same
        found[order[1:]] = same
        found[order[:-1]] |= same
        places, rolling, again = places[found], rolling[found], again[found]
        yield length, places, places[again]


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the n-grams that begin at ``starts``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def line_repeats(text: str) -> tuple[int, int]:
    """Number of lines with a word that equal an earlier line, and their word characters."""
    lines = text.split("\n")
    if len(lines) == 1 or len(set(lines)) == len(lines):
        return 0, 0
    seen: set[str] = set()
    count = chars = 0
    for line in lines:
        size = len(line) - sum(map(line.count, " \t\v\f\r"))
        if size and line in seen:
            count, chars = count + 1, chars + size
        seen.add(line)
    return count, chars


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition measures of every whole text, and whether it is kept.

    ``base_failed`` marks texts of fewer than 50 words or with over half of their words in
    3-word windows found twice or more.  ``kept`` texts pass that and keep the share of
    word characters inside repeated lines, and inside later occurrences of n-grams of 5 to
    10 words, under the limits above.  Null and empty texts have no words and fail.  Each
    row is judged by itself, whatever its ``doc_id``.
    """

    def judge(batches):
        for batch, texts in text_slices(batches):
            words = split_words(texts)
            n, total = np.diff(words.bounds), len(words.codes)
            spelled = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
            chars = spelled[words.codes]

            def per_text(values, bounds=words.bounds):
                return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

            word_chars = per_text(chars)
            size = np.maximum(word_chars, 1)
            lines = np.array([line_repeats(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
            line_coverage = lines[:, 1] / size
            excessive = line_coverage > MAX_LINE_COVERAGE
            repeat_words, coverage = None, {}
            for length, places, later in repeated_starts(words, [REPEATED_WINDOW, *MAX_NGRAM_COVERAGE]):
                if length == REPEATED_WINDOW:
                    repeat_words = per_text(covered(places, length, total))
                    continue
                coverage[length] = per_text(np.where(covered(later, length, total), chars, 0)) / size
                excessive |= coverage[length] > MAX_NGRAM_COVERAGE[length]
            failed = (n < MIN_WORDS) | (100 * repeat_words > 50 * n)
            maps = pa.MapArray.from_arrays(
                pa.array(np.arange(len(n) + 1) * len(coverage), pa.int32()),
                pa.array(np.tile(list(coverage), len(n)), pa.int32()),
                pa.array(np.column_stack(list(coverage.values())).ravel()),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(n),
                    pa.array(word_chars),
                    pc.count_substring_regex(texts, SYMBOLS).cast(pa.int64()),
                    pa.array(lines[:, 0]),
                    pa.array(repeat_words),
                    pa.array(failed),
                    pa.array(~failed & ~excessive),
                    pa.array(line_coverage),
                    maps,
                ],
                [
                    "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "line_coverage", "ngram_coverage",
                ],
            )

    return docs.select("doc_id", "text").mapInArrow(judge, RULES)
