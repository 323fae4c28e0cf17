"""Secret scanning over a ledger of blobs.

Every version of every text is addressed by the SHA-256 of its content. The ledger remembers
which blob was scanned with which version of which rule, and what was found. A run scans a blob
once, however many paths and versions hold it, and only with the rules the ledger lacks for it;
the findings are then joined back to all versions. Adding a rule or raising its version makes the
next run scan every blob with that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import shorten_batches
from starmart.llm.hot_keys import join_each
from starmart.session import Workspace

LEDGER_SCHEMA = "blob_id string, rules array<string>, spans array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and not overlapping; those whose ``group`` is shorter than
    ``least`` characters are dropped afterwards, so they still use up the text they cover."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6, any_case=True),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, r"[0-9a-f]{24,}", least=24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("code_host_token", 1, r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def blob_address(text: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text; NULL is addressed as the empty text."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def _scanner(rules: Sequence[Rule]):
    @F.pandas_udf("array<struct<rule: string, start: bigint, end: bigint>>")
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        compiled = {r.key: (r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules}
        for texts, wanted in batches:
            found = []
            for text, keys in zip(texts, wanted):
                spans = []
                for key in keys:
                    rule, pattern = compiled[key]
                    for match in pattern.finditer(text):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            spans.append({"rule": key, "start": match.start(), "end": match.end()})
                found.append(spans)
            yield pd.Series(found, dtype="object")

    return scan


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per blob known to the ledger at ``path``; no rows when there is no ledger yet."""
    try:
        rows = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return rows.groupBy("blob_id").agg(F.flatten(F.collect_list("rules")).alias("rules"), F.flatten(F.collect_list("spans")).alias("spans"))


def scan_unseen(versions: DataFrame, ledger_path: str, *, text_col: str = "text", rules: Sequence[Rule] = RULES) -> None:
    """Scan the blobs of ``versions`` with the rules the ledger lacks for them, and record both.

    A blob's copies are reduced to one inside each task before anything is shuffled, so a text
    that a third of all rows share costs no more than any other. Where there is a ledger already,
    addresses are compared with it first and texts of known blobs are left where they are; a run
    without anything new moves no text at all. One that stops half-way leaves the ledger as it was.
    """
    shorten_batches()
    spark = versions.sparkSession
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = versions.select(blob_address(text).alias("blob_id"), text.alias("content"))
    known = read_ledger(spark, ledger_path).select("blob_id", F.col("rules").alias("known"))
    current = F.array(*[F.lit(rule.key) for rule in rules])
    lacking = F.array_except(current, F.coalesce("known", F.array().cast("array<string>")))
    if not known.isEmpty():
        addresses = texts.select("blob_id").distinct().join(known, "blob_id", "left").where(F.size(lacking) > 0).select("blob_id")
        work = Workspace(spark, "secret-scan")
        wanted = work.keep(addresses, "wanted")
        if wanted.isEmpty():
            return
        texts = texts.join(wanted, "blob_id", "left_semi")
    blobs = texts.groupBy("blob_id").agg(F.first("content").alias("content"))
    unseen = blobs.join(known, "blob_id", "left").select("blob_id", "content", lacking.alias("rules")).where(F.size("rules") > 0)
    scanned = unseen.select("blob_id", "rules", _scanner(rules)("content", "rules").alias("spans"))
    scanned.write.mode("append").parquet(ledger_path)


def scan_versions(versions: DataFrame, ledger_path: str, *, keys: Sequence[str] = ("doc_id",), text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings of every row of ``versions``: its ``keys``, ``blob_id`` and ``spans``.

    ``spans`` holds ``(start, end, kind)`` with positions in code points, end exclusive, ordered by
    start and then by the order of ``rules``; it is empty where nothing was found. NULL counts as
    the empty text, repeated rows each get their findings, other columns are not read, and an
    empty table gives an empty result.
    """
    scan_unseen(versions, ledger_path, text_col=text_col, rules=rules)
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    names = F.array(*[F.lit(r.kind) for r in rules])
    current = F.filter("spans", lambda s: kinds[s["rule"]].isNotNull())
    ordered = F.array_sort(F.transform(current, lambda s: F.struct(s["start"].alias("start"), kinds[s["rule"]].alias("rank"), s["end"].alias("end"))))
    spans = F.transform(ordered, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), names[s["rank"]].alias("kind")))
    found = read_ledger(versions.sparkSession, ledger_path).where(F.size("spans") > 0).select("blob_id", spans.alias("spans"))
    paths = versions.select(*[F.col(f"`{k}`") for k in keys], blob_address(F.col(f"`{text_col}`")).alias("blob_id"))
    nothing = F.array().cast("array<struct<start: bigint, end: bigint, kind: string>>")
    return join_each(paths, found, "blob_id", "left").select(*[F.col(f"`{k}`") for k in keys], "blob_id", F.coalesce("spans", nothing).alias("spans"))


def listed_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
