"""Language identification by words, with shorter and shorter letter groups for unseen words."""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exomelake.llm.common import keep_one, map_columns
from exomelake.sources.tables import read_table

PREDICTED = "doc_id long, lang_pred string, score double"
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Scores of so many words are kept by a task; beyond it, it starts anew.
REMEMBERED = 1 << 17


class LanguageModel:
    """How much words and letter groups speak for each language.

    A key's weight in a language is the log of its frequency there over that of an
    unseen key. Counts are brought to the same total for every language, so
    little text is no advantage. Only weights above 0 are stored: those of row ``i`` are
    ``weight[start[i]:start[i + 1]]``, for the languages in ``lang``.
    """

    def __init__(self, counts: list[tuple[str, str, int]], longest: int = 5):
        self.languages = sorted({lang for lang, _, _ in counts})
        self.longest = longest
        at = {lang: i for i, lang in enumerate(self.languages)}
        self.start, self.lang, self.weight = np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32)
        self.words = self._rows((word, at[lang], n) for lang, word, n in counts)
        self.groups = [{}]
        for size in range(1, longest + 1):
            marked = ((f"^{word}$", at[lang], n) for lang, word, n in counts)
            self.groups.append(self._rows((word[i : i + size], lang, n) for word, lang, n in marked for i in range(len(word) - size + 1)))
        for mark in "^$":
            self.groups[1].pop(mark, None)

    def _rows(self, counts: Iterable[tuple[str, int, int]]) -> dict[str, int]:
        """Adds the weights of keys counted by language, and tells the row of each key."""
        table: dict[str, int] = {}
        places, seen, size = array("q"), array("d"), len(self.languages)
        for key, lang, n in counts:
            places.append(table.setdefault(key, len(table)) * size + lang)
            seen.append(n)
        if not table:
            return {}
        place, inverse = np.unique(np.array(places), return_inverse=True)
        total = np.bincount(inverse, np.array(seen))
        lang = place % size
        of_language = np.bincount(lang, total, size)
        first = len(self.start) - 1
        self.start = np.append(self.start, self.start[-1] + np.cumsum(np.bincount(place // size, minlength=len(table))))
        self.lang = np.append(self.lang, lang.astype(np.int32))
        self.weight = np.append(self.weight, np.log1p(2 * total * of_language.max() / of_language[lang]).astype(np.float32))
        return {key: first + i for key, i in table.items()}

    def rows(self, word: str) -> list[int]:
        """Rows of weights whose mean is the word's: its own if it is known, or those of its longest known letter groups."""
        if (known := self.words.get(word)) is not None:
            return [known]
        marked = f"^{word}$"
        for size in range(min(self.longest, len(marked)), 0, -1):
            get = self.groups[size].get
            if found := [row for i in range(len(marked) - size + 1) if (row := get(marked[i : i + size])) is not None]:
                return found
        return []


def fit_language_model(labelled: DataFrame, documents: int = 300) -> LanguageModel:
    """Learns all words in ``text`` of about ``documents`` rows of each ``lang``.

    A language with fewer rows is learned from all of them, however large the
    corpus. The bound keeps the model's size the same for any corpus of the same
    languages; which rows are taken follows from a hash of id and text.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    # One row per language, as the model itself has one column per language.
    taken = rows.join(F.broadcast(sizes), "lang").where(place * F.col("rows") < documents)
    seen = taken.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts = seen.groupBy("lang", "word").count().toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    return LanguageModel(list(zip(*(c.to_pylist() for c in counts.columns), strict=True)))


class _Scorer:
    """Rows of a score table for the pieces that stand between white space."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.at: dict[str, int] = {}
        self.table = np.zeros((REMEMBERED, len(model.languages) + 1), np.float32)

    def add(self, chunks: list[str]) -> None:
        """Scores new pieces, all at once."""
        first = len(self.at)
        owner, rows, counts = [], [], []
        for i, chunk in enumerate(chunks, first):
            self.at[chunk] = i
            for word in LETTERS.findall(chunk.lower()):
                found = self.model.rows(word)
                owner.append(i)
                rows += found
                counts.append(len(found))
        self.table[first : len(self.at)] = 0
        owner, counts = np.array(owner, np.int64), np.array(counts, np.int64)
        np.add.at(self.table[:, -1], owner, 1)
        owner, counts = owner[counts > 0], counts[counts > 0]
        if len(owner):
            start, rows = self.model.start, np.array(rows, np.int64)
            n = start[rows + 1] - start[rows]
            # The places of all weights of these rows, one row after the other.
            places = np.arange(n.sum()) + np.repeat(start[rows] - (np.cumsum(n) - n), n)
            to = np.repeat(np.repeat(owner, counts) * self.table.shape[1], n) + self.model.lang[places]
            np.add.at(self.table.reshape(-1), to, self.model.weight[places] / np.repeat(np.repeat(counts, counts), n).astype(np.float32))

    def score(self, text: str) -> np.ndarray:
        chunks = text.split()
        total = np.zeros(self.table.shape[1])
        for lo in range(0, len(chunks), REMEMBERED // 4):
            part = chunks[lo : lo + REMEMBERED // 4]
            if len(self.at) + len(part) > REMEMBERED:
                self.at.clear()
            if new := [c for c in dict.fromkeys(part) if c not in self.at]:
                self.add(new)
            total += self.table[[self.at[c] for c in part]].sum(0, dtype=np.float64)
        return total


def _predict(doc_id: pa.Array, text: pa.Array, model, key: str) -> dict:
    scorer = keep_one(("language", key), lambda: _Scorer(model.value))
    names, langs, scores = scorer.model.languages, [], []
    for body in text.to_pylist():
        total = scorer.score(body or "")
        if not total[-1] or not names:
            langs.append(UNKNOWN)
            scores.append(0.0)
            continue
        chance = np.exp(total[:-1] - total[:-1].max())
        langs.append(names[int(np.argmax(chance))])
        scores.append(float(chance.max() / chance.sum()))
    return {"doc_id": doc_id, "lang_pred": langs, "score": scores}


def predict_language(docs: DataFrame, model: LanguageModel, keep: bool = False) -> DataFrame:
    """The most likely language of each row's whole text, with its posterior probability.

    With ``keep``, the other columns of ``docs`` stay.

    A text that is null, empty or without a letter is ``und`` with score 0, as
    is every text when the model has learned from no row. Ties go to the
    language whose name sorts first.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_columns(docs, ["doc_id", "text"], partial(_predict, model=sent, key=uuid.uuid4().hex), PREDICTED, keep)


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
