"""Language identification by words first, then by shorter and shorter pieces.

A word seen in training scores by its log frequency in each language. An unseen
word backs off to the longest character n-grams known, down to single letters.
The language with the highest sum over all words of a text wins.

That sum only tells the known languages from one another. Whether a text is in
any of them shows in how likely each of its letters is after the two before it:
the mean over a text does not depend on its length, and is compared with that of
all documents labelled with its language.

Frequencies are learnt from all labelled documents. The model holds the ``TERMS``
most frequent words and n-grams, so its size is bounded and it can be sent to
every executor.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.config import stored

TERMS = 100_000
LONGEST = 5  # characters of an n-gram
CACHED_WORDS = 100_000
UNKNOWN = "und"
LEAST_BELIEF = 0.4  # documents below it are dropped by keep_identified
SURE = 0.9  # belief from which a prediction replaces a label
UNSEEN = -8.0  # log-likelihood of a letter never or hardly seen after the two before it
STRANGE = 2.0  # how far a text's mean log-likelihood may lie below its language's usual one
RARE = 1e-4  # share of all n-grams of its length below which one counts as never seen, as a few wrong labels could bring it in

LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Log frequency of words and n-grams (one row each) in each language (columns).

    ``spelling`` has, in the same rows, the log-likelihood of the last letter of
    each n-gram of up to three after the others, and its sum over each word.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    spelling: np.ndarray


def _grams(size: int) -> Column:
    starts = F.sequence(F.lit(1), F.length("term") - size + 1)
    return (F.when(F.length("term") >= size, F.transform(starts, lambda i: F.substring("term", i, F.lit(size))))
            .otherwise(F.array().cast("array<string>")))


def _terms(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Words and n-grams with their counts in each language."""
    words = stored(docs.select(F.col(lang).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"))).alias("term"))
                   .groupBy("lang", "term").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    grams = (words.select("lang", "n", F.explode(F.concat(*map(_grams, range(1, LONGEST + 1)))).alias("term"))
             .groupBy("lang", "term").agg(F.sum("n").alias("n")))
    return words.select("lang", F.lit(True).alias("word"), "term", "n").unionByName(
        grams.select("lang", F.lit(False).alias("word"), "term", "n"))


def _frequent(found: DataFrame, languages: list[str], terms: int) -> DataFrame:
    """The ``terms`` most frequent words and n-grams, in one partition, with a count for each language."""
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "n")))
    top = (found.groupBy("word", "term").agg(F.sum("n").alias("total"), by_lang.alias("by_lang"))
           .orderBy(F.desc("total"), "word", "term").limit(terms))
    return top.select("word", "term", F.array(*(F.coalesce(F.col("by_lang")[x], F.lit(0)) for x in languages)).alias("counts"))


def _spelling(word: str, grams: dict[str, int], letters: np.ndarray) -> np.ndarray:
    """Summed log-likelihood of a word's letters in each language."""
    rows = [grams.get(word[max(0, end - 3):end]) for end in range(1, len(word) + 1)]
    known = [row for row in rows if row is not None]
    return letters[known].sum(0) + UNSEEN * (len(rows) - len(known))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", terms: int = TERMS) -> Model:
    """Learn from all documents with a text and a language; others are passed over."""
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    languages = sorted(r[0] for r in known.select(lang).distinct().collect())
    if not languages:
        return Model([], {}, {}, np.zeros((0, 0)), np.zeros((0, 0)))
    # As an Arrow table: rows collected from a sorted and limited table would reach the driver
    # from each partition, as many as the limit from every one.
    frequent = _frequent(_terms(known, text, lang), languages, terms).toArrow()
    words: dict[str, int] = {}
    grams: dict[str, int] = {}
    for i, (word, term) in enumerate(zip(frequent["word"].to_pylist(), frequent["term"].to_pylist())):
        (words if word else grams)[term] = i
    table = np.array(frequent["counts"].combine_chunks().flatten(), float).reshape(-1, len(languages))
    # Add-half smoothing within words and within n-grams of one length.
    groups: dict[int, list[int]] = {0: list(words.values())}
    for gram, i in grams.items():
        groups.setdefault(len(gram), []).append(i)
    seen = np.zeros(table.shape, bool)
    for rows in groups.values():
        seen[rows] = table[rows] > RARE * table[rows].sum(0)
        part = table[rows] + 0.5
        table[rows] = np.log(part / part.sum(0))
    spelling = np.zeros_like(table)
    for gram, i in grams.items():
        if len(gram) <= 3:  # what a frequent n-gram starts with is at least as frequent, so it is known
            likelihood = table[i] - (table[grams[gram[:-1]]] if len(gram) > 1 else 0)
            spelling[i] = np.where(seen[i], np.clip(likelihood, UNSEEN, 0), UNSEEN)
    for word, i in words.items():
        spelling[i] = _spelling(word, grams, spelling)
    return Model(languages, words, grams, table, spelling)


class WordScores:
    """Scores of every word by a model; what unseen words gave is kept for a while."""

    def __init__(self, model: Model, spelling: bool = True):
        self.model, self.known, self.spelling = model, len(model.scores), spelling
        table = np.hstack((model.scores, model.spelling)) if spelling else model.scores
        self.rows = np.zeros((self.known + CACHED_WORDS, table.shape[1]))
        self.rows[:self.known] = table
        self.at = dict(model.words)
        self.next = self.known

    def of(self, words: list[str]) -> np.ndarray:
        """Summed scores of the words for each language, then, if wanted, those of their spelling."""
        total = np.zeros(self.rows.shape[1])
        for i in range(0, len(words), CACHED_WORDS):
            part = words[i:i + CACHED_WORDS]
            unseen = [w for w in set(part) if w not in self.at]
            if self.next + len(unseen) > len(self.rows):
                self.at, self.next = dict(self.model.words), self.known
                unseen = [w for w in set(part) if w not in self.at]
            for word in unseen:
                row = self.back_off(word)
                self.rows[self.next] = np.append(row, _spelling(word, self.model.grams, self.model.spelling)) if self.spelling else row
                self.at[word] = self.next
                self.next += 1
            total += self.rows[np.fromiter(map(self.at.__getitem__, part), np.int64, len(part))].sum(0)
        return total

    def back_off(self, word: str) -> np.ndarray:
        """Mean score of the longest known n-grams that follow one another in the word."""
        grams, found, i = self.model.grams, [], 0
        while i < len(word):
            for size in range(min(LONGEST, len(word) - i), 0, -1):
                if (row := grams.get(word[i:i + size])) is not None:
                    found.append(row)
                    i += size
                    break
            else:
                i += 1
        return self.model.scores[found].mean(0) if found else np.zeros(len(self.model.languages))


def judge(text: str | None, scores: WordScores) -> tuple[str, float, float | None]:
    """The likeliest language, its share of belief, and the mean log-likelihood of the letters in it, if wanted."""
    words = LETTERS.findall(text.lower()) if text else []
    # The pattern also finds number signs such as ½.
    if not any(c.isalpha() for word in words for c in word) or not scores.model.languages:
        return UNKNOWN, 0.0, UNSEEN
    found, languages = scores.of(words), len(scores.model.languages)
    total = found[:languages]
    best = int(total.argmax())
    return (scores.model.languages[best], float(1 / np.exp(total - total[best]).sum()),
            float(found[languages + best] / sum(map(len, words))) if scores.spelling else None)


def identify(text: str | None, scores: WordScores) -> tuple[str, float]:
    """The likeliest language and its share of belief; ``und`` if there is no letter to go by."""
    return judge(text, scores)[:2]


def language_of(text: Column, model: Model, spelling: bool = True) -> Column:
    """``lang``, ``score`` (0 to 1) and, if wanted, ``spelling`` (mean log-likelihood of a letter) of each whole text."""
    shared = None

    @F.arrow_udf("struct<lang:string,score:double,spelling:double>")
    def predict(texts: pa.Array) -> pa.Array:
        nonlocal shared
        shared = shared or WordScores(model, spelling)
        found = [judge(t.as_py(), shared) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.float64()))],
            names=["lang", "score", "spelling"])

    # Else a filter on the result would have every text read twice.
    return predict.asNondeterministic()(text)


def usual_spelling(found: DataFrame, lang: str = "lang") -> dict[str, float]:
    """The median ``spelling`` of all documents in each language, those with another label left out.

    ``found`` holds the result of ``language_of`` in ``_found``.
    """
    # Rounded, so that a median has few different values to keep.
    spelling = F.median(F.round("_found.spelling", 3)).alias("usual")
    return {r["lang"]: r["usual"] for r in found.where(F.col(lang) == F.col("_found.lang"))
            .groupBy(F.col("_found.lang").alias("lang")).agg(spelling).collect()}


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang", least: float = LEAST_BELIEF) -> DataFrame:
    """``docs`` whose language can be told, with the predicted one in ``lang``.

    The model is learnt from all rows of ``docs`` that have a language. Without
    any, only texts that have no letter are dropped. A text spelt unlike the
    documents of its likeliest language is in none of them and is
    dropped, too. A label stays where the text leaves the language open.
    """
    model = fit(docs, text, lang)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    # Written once, as the limits come from all predictions.
    found = stored(docs.withColumn("_found", language_of(F.col(text), model)), "languages")
    usual = usual_spelling(found, lang)
    # A language that no document is found to be in has no limit.
    limits = F.create_map(*(F.lit(x) for name in model.languages for x in (name, usual.get(name, -np.inf) - STRANGE)))
    # The fewer letters, the further their mean may stray by chance.
    chance = 1 / F.sqrt(F.greatest(F.length(text), F.lit(1)))
    sure = F.col(lang).isNull() | (F.col("_found.score") >= SURE)
    return (found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= least)
                        & (F.col("_found.spelling") >= limits[F.col("_found.lang")] - chance))
            .withColumn(lang, F.when(sure, F.col("_found.lang")).otherwise(F.col(lang))).drop("_found"))
