"""Passages that occur more than once, found with an enhanced suffix array, and their removal.

Two passages of ``least`` bytes are equal only if the 32 bytes inside them with the smallest hash, their
anchor, are equal too and stand at the same place. So suffixes are taken at anchors only, one for about
85 bytes of text, and those that start with the same anchor meet in one bucket. An anchor's context is
all bytes of the passages that it is the anchor of. Equal contexts become one entry with a count.

The entries of a bucket, sorted by what follows the anchor, with the common prefixes of neighbours, are
a suffix array with its LCP array. A scan with a stack visits the tree of common-prefix intervals; in each,
the bytes before the anchor are compared as well, which shows how far every occurrence extends to the
left with another one. That gives the longest repeats of all occurrences, not only of neighbours.

No task holds more than ``CROWDED`` entries of a bucket. Those of a fuller one are cut into their passages,
which are the intervals of depth ``least`` themselves, and counted all over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import shorten_batches
from starmart.llm.shuffles import brief_shuffles
from starmart.session import Workspace

LEAST = 200
ANCHOR = 32
#: Entries of a bucket that one task compares: about 8 MB.
CROWDED = 20_000
#: Bytes looked at together; places in them take 24 bits.
SLICE = 1 << 22
PLACE = np.uint64((1 << 24) - 1)

OCCURRENCES = "row bigint, start int, shift int, length int, bucket bigint, one bigint, two bigint"
ENTRY = ["bucket", "one", "two"]


def anchors(data: bytes, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First passage, anchor and bucket of every stretch of passages with the same anchor.

    A passage is ``least`` bytes long and named by its first byte; of equal hashes the first counts.
    """
    count, wide = len(data) - least + 1, least - ANCHOR + 1
    firsts, places, buckets = [], [], []
    for begin in range(0, max(0, count), SLICE):
        part = np.frombuffer(data, np.uint8, min(SLICE, count - begin) + least - 1, begin).astype(np.uint64)
        for bytes_ in (1, 2, 4):
            part = part[:-bytes_] | part[bytes_:] << np.uint64(8 * bytes_)
        factors = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)
        hashed = sum(part[at : len(part) - 24 + at] * np.uint64(factor) for at, factor in zip(range(0, 32, 8), factors))
        hashed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        hashed ^= hashed >> np.uint64(29)
        smallest, reach = hashed & ~PLACE | np.arange(len(hashed), dtype=np.uint64), 1
        while 2 * reach <= wide:
            smallest, reach = np.minimum(smallest[:-reach], smallest[reach:]), 2 * reach
        here = len(hashed) - wide + 1
        place = (np.minimum(smallest[:here], smallest[wide - reach : wide - reach + here]) & PLACE).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        firsts.append(new + begin)
        places.append(place[new] + begin)
        buckets.append(hashed[place[new]].view(np.int64))
    if not firsts:
        return (np.zeros(0, np.int64),) * 3
    first, place, bucket = map(np.concatenate, (firsts, places, buckets))
    new = np.concatenate([[True], place[1:] != place[:-1]])
    return first[new], place[new], bucket[new]


def _digests(pieces: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, pieces)), np.int64).reshape(-1, 2)


def _as_occurrences(made: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if made:
        kinds = [pa.int64(), *[pa.int32()] * 3, *[pa.int64()] * 3]
        columns = [pa.array(np.ascontiguousarray(c).astype(k.to_pandas_dtype())) for c, k in zip(np.concatenate(made).T, kinds)]
        yield pa.RecordBatch.from_arrays(columns, ["row", "start", "shift", "length", *ENTRY])


def _occurrences(least: int):
    """Every context of every text: where it starts, its anchor's place in it, its length and digest."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for row, data in zip(batch.column("row").to_pylist(), batch.column("content").to_pylist()):
                start, place, bucket = anchors(data, least)
                if len(start):
                    end = np.append(start[1:] - 1, len(data) - least) + least
                    digest = _digests([data[a:b] for a, b in zip(start.tolist(), end.tolist())])
                    made.append(np.column_stack([np.full(len(start), row), start, place - start, end - start, bucket, digest]))
            yield from _as_occurrences(made)

    return find


def _texts_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each text once, with the list of the contexts ``wanted`` from it."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct(*[c for c in wanted.columns if c != "row"])).alias("contexts"))
    return rows.select("row", "content").join(lists, "row")


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows the start of each context's anchor, and what comes before it, backwards."""
    for batch in batches:
        rows = []
        for data, contexts in zip(batch.column("content").to_pylist(), batch.column("contexts").to_pylist()):
            for c in contexts:
                at = c["start"] + c["shift"]
                rows.append((c["bucket"], c["one"], c["two"], c["entries"], data[at : c["start"] + c["length"]], data[c["start"] : at][::-1]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (*[pa.int64()] * 4, *[pa.binary()] * 2))], [*ENTRY, "entries", "after", "before"])


def _passages(least: int):
    """Digest and place of every passage of every entry."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for one, two, after, before in zip(*(batch.column(c).to_pylist() for c in ("one", "two", "after", "before"))):
                data = before[::-1] + after
                count = len(data) - least + 1
                made.append(np.column_stack([_digests([data[i : i + least] for i in range(count)]), np.full(count, one), np.full(count, two), np.arange(count)]))
            if made:
                columns = np.ascontiguousarray(np.concatenate(made).T)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:4]), pa.array(columns[4].astype(np.int32))], ["digest", "digest2", "one", "two", "from"])

    return cut


def _padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    wide = max(1, int(sizes.max(initial=0)))
    return np.frombuffer(b"".join(t.ljust(wide, b"\0") for t in texts), np.uint8).reshape(-1, wide), sizes


def _common(matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row and the one before it; 0 for the first."""
    differ = np.ones((len(matrix) - 1, matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=differ[:, :-1])
    return np.concatenate([[0], np.minimum(differ.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))])


def intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, end)`` of every interval of sorted suffixes with a common prefix of ``least`` or more."""
    open_: list[tuple[int, int]] = []
    for at, depth in enumerate([*common.tolist()[1:], 0], 1):
        first = at - 1
        while open_ and open_[-1][0] > depth:
            found, first = open_.pop()
            yield found, first, at
        if depth >= least and (not open_ or open_[-1][0] < depth):
            open_.append((depth, first))


def repeats(bucket: np.ndarray, after: list[bytes], before: list[bytes], least: int = LEAST) -> Iterator[tuple[int, int, int]]:
    """``(entry, left, right)``: bytes before and after the anchor's start that another entry shares.

    Entries are sorted by ``bucket`` and ``after``, and only repeats of ``least`` bytes or more are given.
    """
    follow, sizes = _padded(after)
    lead, lead_sizes = _padded(before)
    same = np.concatenate([[False], bucket[1:] == bucket[:-1]])
    number = np.cumsum(~same)
    common = np.where(same, _common(follow, sizes), 0)
    keyed = np.concatenate([number.astype(">u4").view(np.uint8).reshape(-1, 4), lead, np.ones((len(lead), 1), np.uint8)], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{keyed.shape[1]}").ravel(), kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    lead_common = np.append(np.where(number[order] == np.concatenate([[-1], number[order][:-1]]), _common(lead[order], lead_sizes[order]), 0), 0)
    for depth, first, end in intervals(common, least - lead.shape[1]):
        ranks = np.sort(rank[first:end])
        shared = np.minimum.reduceat(lead_common, ranks + 1)[:-1]
        longest = np.maximum(np.concatenate([[0], shared]), np.concatenate([shared, [0]]))
        for at in np.flatnonzero(longest + depth >= least).tolist():
            yield int(order[ranks[at]]), int(longest[at]), depth


def _repeated_parts(least: int):
    """Parts of contexts that another context of the bucket holds as well."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def found(table: pa.Table) -> pa.RecordBatch:
            before = table["before"].to_pylist()
            parts = list(repeats(table["bucket"].to_numpy(), table["after"].to_pylist(), before, least))
            entry = np.array([p[0] for p in parts], np.int64)
            ends = [(len(before[e]) - left, len(before[e]) + right) for e, left, right in parts]
            columns = [table["one"].to_numpy()[entry], table["two"].to_numpy()[entry], [a for a, _ in ends], [b for _, b in ends]]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["one", "two", "from", "to"])

        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
                bucket = held["bucket"].to_numpy()
                whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on in the next batch
                if whole:
                    yield found(held.slice(0, whole))
                    held = held.slice(whole)
        if held is not None:
            yield found(held)

    return scan


def merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """The runs of bytes that sorted, overlapping spans cover."""
    runs: list[list[int]] = []
    for span in spans:
        if runs and span["from"] <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], span["to"])
        else:
            runs.append([span["from"], span["to"]])
    return [tuple(run) for run in runs]


def without_spans(content: Column, covered: Column) -> Column:
    """Struct of ``n_bytes``, merged ``spans`` and ``kept`` of a text and the sorted spans that cover it."""

    @F.pandas_udf("n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
    def cut(contents: pd.Series, spans: pd.Series) -> pd.DataFrame:
        made = []
        for data, found in zip(contents, spans):
            runs = merged(found) if found is not None else []
            kept = b"".join(data[a:b] for a, b in zip([0, *[end for _, end in runs]], [*[start for start, _ in runs], len(data)]))
            made.append((len(data), [{"start": a, "end": b} for a, b in runs], kept))
        return pd.DataFrame(made, columns=["n_bytes", "spans", "kept"])

    return cut(content, covered)


def remove_repeats(docs: DataFrame, *, least: int = LEAST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are the runs of UTF-8 bytes, end exclusive, covered by strings of ``least`` bytes (at least
    64) that start anywhere else too, in the same text or another; ``kept`` is the text without them, as
    bytes. Every row counts as a text of its own, also when it repeats another or has no id. NULL is an
    empty text. Other columns are not read, and an empty table gives an empty result.
    """
    if least < 2 * ANCHOR:
        raise ValueError(f"repeats must be at least {2 * ANCHOR} bytes long, not {least}")
    shorten_batches()
    work = Workspace(docs.sparkSession, "repeats")

    def kept(df: DataFrame, name: str) -> DataFrame:
        with brief_shuffles(docs.sparkSession):
            return work.keep(df, name)

    content = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    rows = kept(docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").alias("id"), content.alias("content")), "rows")
    every = kept(rows.select("row", "content").mapInArrow(_occurrences(least), OCCURRENCES), "every")
    # Written tables on both sides let Spark split the tasks of a bucket that very many contexts share.
    met = kept(every.groupBy("bucket").count().where("count > 1").select("bucket"), "met")
    places = kept(every.join(met, "bucket"), "places")
    work.drop("every", "met")

    example = [F.min("row").alias("row"), F.min_by("start", "row").alias("start"), F.min("shift").alias("shift"), F.min("length").alias("length")]
    entries = kept(places.groupBy(*ENTRY).agg(F.count("*").alias("copies"), *example), "entries")
    shared = kept(entries.groupBy("bucket").agg(F.count("*").alias("entries")).where("entries > 1"), "shared")
    sides = kept(_texts_of(rows, entries.join(shared, "bucket")).mapInArrow(_sides, "bucket bigint, one bigint, two bigint, entries bigint, after binary, before binary"), "sides")
    sorted_ = sides.where(F.col("entries") <= CROWDED).repartition("bucket").sortWithinPartitions("bucket", "after")
    scanned = sorted_.mapInArrow(_repeated_parts(least), "one bigint, two bigint, from int, to int")
    passages = kept(sides.where(F.col("entries") > CROWDED).mapInArrow(_passages(least), "digest bigint, digest2 bigint, one bigint, two bigint, from int"), "passages")
    repeated = passages.groupBy("digest", "digest2").count().where("count > 1")
    counted = passages.join(repeated, ["digest", "digest2"]).select("one", "two", "from", (F.col("from") + least).alias("to"))
    everywhere = entries.where("copies > 1").select("one", "two", F.lit(0).alias("from"), F.col("length").alias("to"))
    parts = kept(everywhere.unionAll(scanned).unionAll(counted), "parts")
    work.drop("entries", "shared", "sides", "passages")

    spans = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    covered = kept(places.join(parts, ["one", "two"]).groupBy("row").agg(F.array_sort(F.collect_list(spans)).alias("covered")), "covered")
    work.drop("places", "parts")
    made = rows.join(covered, "row", "left").select(F.col("id").alias(id_col), without_spans(F.col("content"), F.col("covered")).alias("made"))
    return made.select(id_col, "made.*")
