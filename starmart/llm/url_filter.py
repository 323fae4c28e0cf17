"""URL filtering by rules and, where no rule fits, by character language models.

Two smoothed variable-order Markov models are learned: one from URLs that the rules accept, one
from URLs they reject. A URL is judged by the difference of its log-likelihoods per character,
against a threshold calibrated on the same URLs, each judged as if the models had not seen it.

Every URL that a rule decides is counted. Contexts are hashed into a fixed number of places, so the
models keep a bounded size however many URLs there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest context in characters, and bits of a context's place and of the character that follows it.
ORDER = 4
PLACE_BITS, CHARACTER_BITS = 17, 7
START = 2
#: Steps of the likelihood ratio, in which the threshold is found.
STEP = 0.001
VERDICTS = ("allow", "block")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or NULL.

    A rule is a host and the start of a path, as in ``example.com/en/``; it fits the host itself
    and every subdomain.
    """
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def cells_of(url: str) -> np.ndarray:
    """A row for each length of context, from none to ``ORDER``: the cell of every character after its context."""
    points = np.frombuffer(url.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    padded = np.concatenate([np.full(ORDER, START, np.uint64), points])
    cells, context = np.empty((ORDER + 1, len(points)), np.int64), np.ones(len(points), np.uint64)
    for k in range(ORDER + 1):
        if k:
            context = (context ^ (context >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + padded[ORDER - k : len(padded) - k] + np.uint64(1)
        places = (context * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PLACE_BITS)
        cells[k] = (places << np.uint64(CHARACTER_BITS)) | (points & np.uint64((1 << CHARACTER_BITS) - 1))
    return cells


class CharacterModel:
    """Markov model of characters; each context backs off to the next shorter one (Witten-Bell)."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray) -> None:
        """``counts`` says how often each of the ascending ``cells`` occurs."""
        self._cells, self._counts = cells, counts
        places = cells >> CHARACTER_BITS
        self._totals = np.bincount(places, counts, 1 << PLACE_BITS)
        self._kinds = np.bincount(places, minlength=1 << PLACE_BITS)

    def _count(self, cells: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._cells, cells), len(self._cells) - 1)
        return np.where(self._cells[at] == cells, self._counts[at], 0)

    def score(self, cells: np.ndarray, *, unseen: bool = False) -> float:
        """Sum of the natural logarithms of the probability of each character.

        With ``unseen``, a URL that the model has learned from is scored as if it had not.
        """
        places = cells >> CHARACTER_BITS
        counts, totals, kinds = self._count(cells), self._totals[places], self._kinds[places]
        if unseen:
            own, at, times = np.unique(cells, return_inverse=True, return_counts=True)
            own_places, place_at = np.unique(own >> CHARACTER_BITS, return_inverse=True)
            gone = self._count(own) == times
            at = at.reshape(cells.shape)
            counts = counts - times[at]
            totals = totals - np.bincount(place_at, times, len(own_places))[place_at][at]
            kinds = kinds - np.bincount(place_at, gone, len(own_places))[place_at][at]
        chance = np.full(cells.shape[1], 1 / 0x110000)
        for count, total, kind in zip(counts, totals, kinds):
            chance = np.where(total > 0, (count + kind * chance) / np.maximum(total + kind, 1), chance)
        return float(np.log(chance).sum())


class UrlJudge:
    """Accepts a URL whose log-likelihood ratio per character reaches the threshold."""

    def __init__(self, models: dict[str, CharacterModel]) -> None:
        """With one class alone there is nothing to compare, and every URL gets that class (accepted where both are empty)."""
        self._models = models
        self.only = None if len(models) == 2 else next(iter(models), "allow")
        self.threshold = 0

    def steps(self, url: str, learned_as: str | None = None) -> int:
        """The ratio in whole steps; ``learned_as`` names the class whose model has learned from this URL."""
        if not url:
            return 0
        cells = cells_of(url)
        accepts, rejects = (self._models[v].score(cells, unseen=v == learned_as) for v in VERDICTS)
        return int(np.floor((accepts - rejects) / len(url) / STEP))

    def calibrate(self, found: pd.DataFrame) -> None:
        """Take the threshold with the highest mean of both classes' shares judged right; of equal ones the nearest to zero.

        ``found`` has the number ``n`` of learned URLs for each ``verdict`` and ratio in ``steps``.
        """
        low = int(found.steps.min())
        marks = np.arange(low, int(found.steps.max()) + 2)
        below = {}
        for verdict in VERDICTS:
            rows = found[found.verdict == verdict]
            counts = np.bincount(rows.steps - low, rows.n, len(marks))
            below[verdict] = (np.cumsum(counts) - counts) / counts.sum()
        right = np.round(below["block"] - below["allow"], 12)
        best = marks[right == right.max()]
        self.threshold = int(best[np.argmin(np.abs(best))])

    def verdict(self, url: str | None) -> str:
        return self.only or ("allow" if self.steps(url or "") >= self.threshold else "block")


def learn_urls(known: DataFrame) -> UrlJudge:
    """Models and threshold from all distinct URLs of ``known`` (``seen``, ``verdict``).

    Tasks count their URLs; only the summed counts, of bounded size, reach the driver.
    """
    spark, known = known.sparkSession, known.distinct()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for verdict, urls in batch.groupby("verdict")["seen"]:
                cells, counts = np.unique(np.concatenate([cells_of(u).ravel() for u in urls]), return_counts=True)
                yield pd.DataFrame({"verdict": verdict, "cell": cells, "n": counts})

    counts = known.mapInPandas(counted, "verdict string, cell bigint, n bigint").groupBy("verdict", "cell").agg(F.sum("n").alias("n"))
    table = counts.toArrow().to_pandas().sort_values("cell")
    judge = UrlJudge({v: CharacterModel(rows.cell.to_numpy(), rows.n.to_numpy()) for v, rows in table.groupby("verdict")})
    if judge.only:
        return judge
    shared = spark.sparkContext.broadcast(judge)

    @F.pandas_udf("int")
    def steps(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for urls, verdicts in batches:
            yield pd.Series([shared.value.steps(u, v) for u, v in zip(urls, verdicts)], dtype="int32")

    judge.calibrate(known.select("verdict", steps("seen", "verdict").alias("steps")).groupBy("verdict", "steps").agg(F.count(F.lit(1)).alias("n")).toArrow().to_pandas())
    return judge


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], *, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every URL's id, ``host``, ``path``, the ``rule`` that fits (or NULL) and the ``verdict``.

    ``rules`` are ``(host and start of path, "allow" or "block")``; the longest that fits decides.
    Other URLs are judged by the models, which learn from every distinct URL that a rule decides.
    The models see host and path. A NULL URL or one without ``://`` has an empty host and path. Repeated rows are kept, other columns are not
    read, and an empty table gives an empty result.
    """
    url = F.col(f"`{url_col}`").cast("string")
    parts = pages.select(F.col(f"`{id_col}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    known = ruled.where("fit is not null").select(F.concat("host", "path").alias("seen"), F.col("fit.verdict").alias("verdict"))
    judge = learn_urls(known)
    shared = pages.sparkSession.sparkContext.broadcast(judge)

    @F.pandas_udf("string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for urls, verdicts in batches:
            yield pd.Series([v or shared.value.verdict(u) for u, v in zip(urls, verdicts)], dtype="object")

    verdict = judged(F.concat("host", "path"), F.col("fit.verdict"))
    return ruled.select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))
