"""Reject documents whose characters or common words are distributed unlike any known language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from monthline.llm import text
from monthline.sources.tables import table_path

# The most frequent function words of each language.
COMMON_WORDS = {
    "de": "der die das und in zu den mit von ist für auf ein eine im dem nicht sich auch als des es an werden aus er hat dass sie nach",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son je",
}
LANGUAGES = sorted(COMMON_WORDS)
VOCABULARY = sorted({w for x in COMMON_WORDS.values() for w in x.split()})

# Lower case, upper case, digits, white space, punctuation, other ASCII, other letters; the last takes no part.
N_CLASSES = 7
CLASS = np.full(256, 5, np.uint8)
for _i, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r", ".,;:'\"?!-()")):
    CLASS[list(_members.encode())] = _i
CLASS[0xC0:], CLASS[0x80:0xC0] = 6, 7
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


def word_hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([text.words(x).hash for x in text.chunks(pa.array(words))])


def histograms(part: text.Texts, found: text.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: counts by character class, counts of each common word and of others, and its language.

    That is the language whose common words it has most of, a word of several
    languages counting less; -1 if under a tenth of the words are common ones.
    """
    known = word_hashes(VOCABULARY)
    order = np.argsort(known)
    place = np.minimum(np.searchsorted(known[order], found.hash), len(known) - 1)
    word = np.where(known[order][place] == found.hash, order[place], len(known))
    words = np.bincount(found.text * (len(known) + 1) + word, minlength=len(part) * (len(known) + 1)).reshape(len(part), -1)
    of = np.repeat(np.arange(len(part)) * 8, np.diff(part.bounds))
    classes = np.bincount(of + CLASS[part.data], minlength=len(part) * 8).reshape(len(part), 8)[:, :N_CLASSES]
    lists = np.array([[w in COMMON_WORDS[x].split() for w in VOCABULARY] for x in LANGUAGES], np.int64)
    votes = words[:, :-1] @ (lists / lists.sum(0)).T
    return classes, words, np.where(10 * words[:, :-1].sum(1) >= words.sum(1), votes.argmax(1), -1)


def base_measures(part: text.Texts, found: text.Words, window: int = 5) -> dict[str, np.ndarray]:
    """Counts behind the plain rules; words and lines are compared as they are written."""
    n, n_words = len(part), np.diff(found.of)
    characters = text.characters(part)
    prefix = part.prefix_hashes(False)
    start, end, of = text.lines(part)
    some = np.searchsorted(found.start, start) < np.searchsorted(found.start, end)
    distinct = np.unique(text.packed(of[some], text.range_hashes(prefix, start[some], end[some])))
    n_lines = np.bincount(of[some], minlength=n) - np.bincount((distinct >> np.uint64(text.HASH_BITS)).astype(np.int64), minlength=n)
    grams = text.ngram_hashes(text.range_hashes(prefix, found.start, found.end), window)
    at = np.flatnonzero(found.text[: len(grams)] == found.text[window - 1 :]) if len(grams) else np.zeros(0, np.int64)
    _, same, times = np.unique(text.packed(found.text[at], grams[at]), return_inverse=True, return_counts=True)
    at = at[times[same] > 1]
    cover = np.bincount(at, minlength=len(found.text) + 1) - np.bincount(at + window, minlength=len(found.text) + 1)[: len(found.text) + 1]
    repeated = np.cumsum(cover)[: len(found.text)] > 0
    return {
        "n_words": n_words,
        "word_chars": np.bincount(found.text, characters[found.end] - characters[found.start], n).astype(np.int64),
        "n_symbols": part.counts(SYMBOL[part.data]),
        "n_dup_lines": n_lines,
        "n_repeat_words": np.bincount(found.text[repeated], minlength=n),
    }


def base_failed(measures: dict[str, np.ndarray]) -> np.ndarray:
    return (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to its row of reference shares."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    m = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(reference > 0, reference * np.log2(reference / m), 0)
    return np.sqrt(np.clip(parts.sum(1) / 2, 0, 1))


def nearest(counts: np.ndarray, references: np.ndarray, language: np.ndarray) -> np.ndarray:
    """Distance to the reference of the text's language, or to the closest one where it has none."""
    every = np.stack([js_distance(counts, np.broadcast_to(x, counts.shape)) for x in references])
    return np.where(language >= 0, every[language, np.arange(len(counts))], every.min(0))


def language_references(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Shares of each character class and common word per language, over all documents that pass the plain rules."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.chunks(batch["text"]):
                found = text.words(part)
                classes, words, language = histograms(part, found)
                rows = np.hstack([classes, words])[ok := (language >= 0) & ~base_failed(base_measures(part, found))]
                total = np.zeros((len(LANGUAGES), rows.shape[1]), np.int64)
                np.add.at(total, language[ok], rows)
                at, kind = np.nonzero(total)
                yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(kind.astype(np.int32)), pa.array(total[at, kind])], ["language", "kind", "n"])

    total = np.zeros((len(LANGUAGES), N_CLASSES + len(VOCABULARY) + 1))
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(scan, "language int, kind int, n long").groupBy("language", "kind").agg(F.sum("n"))
    for language, kind, n in counts.collect():  # languages x kinds at most
        total[language, kind] = n
    classes, words = total[:, :N_CLASSES], total[:, N_CLASSES:]
    return tuple(x / np.maximum(x.sum(1, keepdims=True), 1) for x in (classes, words))


def rate_quality(docs: DataFrame, text_col: str = "text", column: str = "quality", most_class_distance: float = 0.2, most_word_distance: float = 0.34, least_characters: int = 200, least_words: int = 100) -> DataFrame:
    """Add a struct with the verdict ``kept`` and the measures behind it.

    A document fails the plain rules with fewer than 10 words, or when over a
    fifth of its words lie in repeated five-word runs.  Otherwise it is rejected
    if its distance to the reference of its language exceeds a limit, for
    character classes or for common words.  Short texts are noisy samples: under
    ``least_characters`` or ``least_words`` the respective distance is 0.
    Null and empty texts fail the plain rules.
    """
    class_reference, word_reference = language_references(docs, text_col)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    names = [*counts, "class_distance", "word_distance", "base_failed", "kept"]

    @arrow_udf(", ".join(f"{x} long" for x in counts) + ", class_distance double, word_distance double, base_failed boolean, kept boolean")
    def rate(texts: pa.Array) -> pa.Array:
        rows = []
        for part in text.chunks(texts):
            found = text.words(part)
            classes, words, language = histograms(part, found)
            out = base_measures(part, found)
            by_class = np.where(classes.sum(1) >= least_characters, nearest(classes, class_reference, language), 0.0)
            by_word = np.where(out["n_words"] >= least_words, nearest(words, word_reference, language), 0.0)
            failed = base_failed(out)
            kept = ~failed & (by_class <= most_class_distance) & (by_word <= most_word_distance)
            rows.append([*(out[x] for x in counts), by_class, by_word, failed, kept])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], names)

    return docs.withColumn(column, rate(F.col(text_col).cast("string")))


def rated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict of every document and the counts behind it."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return rate_quality(docs).select("doc_id", "quality.*")
