"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its character n-grams, hashed into a fixed number of places and
scaled to length one. Each language's training texts are clustered, and a text gets the language of
the centroid with the highest cosine. One that is far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import shorten_batches

PLACES = 1 << 14
#: Bounds of what a model is fitted on: labelled texts of each language, about, and of all. Where there are
#: so many languages that the second counts, each has fewer texts, but never less than one.
FITTED_TEXTS = 600
FITTED_IN_ALL = 600_000
CENTROIDS = 4
#: A text is rejected below this share of the cosine that nearly all training texts reach.
REJECT_SHARE = 0.2

#: For every code point its lower case if it is a letter, else a space.
LETTERS = np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)), np.uint64, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and counts of the text's n-grams of one to three letters; none without letters.

    Anything but letters parts words, and one space stands before and after each word.
    """
    points = LETTERS[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    points = np.concatenate([[np.uint64(32)], points, [np.uint64(32)]])
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    if len(points) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = points * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + points[1:]
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + points[2:]
    places = np.concatenate([(h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50) for h in (mixed[1:-1], pairs, triples)])
    counts = np.bincount(places.view(np.int64), minlength=PLACES)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class Centroids:
    languages: list[str]  # of each centroid
    vectors: np.ndarray  # a row for each place, a column for each centroid
    idf: np.ndarray
    least: np.ndarray  # cosine below which a centroid's language is rejected

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        places, counts = ngram_counts(text)
        if not len(places):
            return "und", 0.0, True
        if not self.languages:
            return "und", 0.0, True
        weights = np.log1p(counts) * self.idf[places]
        cosines = weights @ self.vectors[places] / np.linalg.norm(weights)
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < self.least[best])


def fit_centroids(texts: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Centroids:
    """Cluster each language's n-gram counts into up to ``CENTROIDS`` centroids."""
    texts = {language: kept for language, rows in sorted(texts.items()) if (kept := [r for r in rows if len(r[0])])}
    seen, total = np.zeros(PLACES), 0
    for rows in texts.values():
        for places, _ in rows:
            seen[places] += 1
            total += 1
    idf = np.log((1 + total) / (1 + seen)) + 1
    names, vectors, least = [], [], []
    for language, rows in texts.items():
        points = np.zeros((len(rows), PLACES), np.float32)
        for point, (places, counts) in zip(points, rows):
            point[places] = np.log1p(counts) * idf[places]
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        centres = points[:: max(1, len(points) // CENTROIDS)][:CENTROIDS].copy()
        for _ in range(10):
            nearest = np.argmax(points @ centres.T, axis=1)
            for k in range(len(centres)):
                if (nearest == k).any():
                    centre = points[nearest == k].sum(axis=0)
                    centres[k] = centre / np.linalg.norm(centre)
        reached = np.quantile((points @ centres.T).max(axis=1), 0.01)
        names += [language] * len(centres)
        vectors += list(centres)
        least += [REJECT_SHARE * reached] * len(centres)
    return Centroids(names, np.array(vectors, np.float64).reshape(-1, PLACES).T.copy(), idf, np.array(least))


def learn_languages(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", fitted_texts: int = FITTED_TEXTS) -> Centroids:
    """Fit on about ``fitted_texts`` rows of each language of ``labelled``, chosen by a hash of the id.

    Rows without a label are left out. Only n-gram counts, of bounded size, reach the driver.
    """
    shorten_batches()
    known = labelled.where(F.col(f"`{lang_col}`").isNotNull())
    label, chance = F.col(f"`{lang_col}`").cast("string"), F.pmod(F.xxhash64(F.lit("language"), F.col(f"`{id_col}`")), F.lit(1_000_000))
    sizes = known.groupBy(label.alias("label")).count().collect()
    if not sizes:
        return fit_centroids({})
    fitted_texts = max(1, min(fitted_texts, FITTED_IN_ALL // len(sizes)))
    below = F.create_map(*[F.lit(x) for r in sizes for x in (r.label, 1_000_000 * fitted_texts // r["count"] + 1)])

    @F.pandas_udf("places array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_counts(t) for t in texts], columns=["places", "counts"])

    sample = known.where(chance < below[label]).select(label.alias("label"), counted(F.col(f"`{text_col}`").cast("string")).alias("ngrams"))
    texts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for row in sample.orderBy("label", "ngrams").toLocalIterator():
        texts.setdefault(row.label, []).append((np.array(row.ngrams.places, np.int64), np.array(row.ngrams.counts, np.int64)))
    return fit_centroids(texts)


def language_of(text: Column, model: Centroids, docs: DataFrame) -> Column:
    """Struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected`` for the whole ``text``.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected. A rejected text still
    names the nearest language.
    """
    shorten_batches()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.nearest(t) for t in texts], columns=["lang", "score", "rejected"])

    return nearest(text.cast("string"))
