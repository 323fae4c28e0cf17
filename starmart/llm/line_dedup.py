"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its runs of five words. With the runs ordered by how rare they are, two lines
of Jaccard similarity t or more share one of their first few runs, so only those are matched. A
candidate must also pass the length filter and the positional filter, and is then verified on the
words themselves. A line goes when an earlier line matches it.

Many lines may share a run, so no group is turned into all its pairs: every line is first compared
with the earliest line of each of its runs, which settles copies of one passage in linear time, and
only lines that are still unsettled look at the other earlier lines.

Most lines share no run with any other. A bit table of fixed size tells nearly all of them apart
before anything is shuffled; where it errs, a line is looked at in vain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import shorten_batches
from starmart.llm.row_keys import with_own_keys
from starmart.llm.shuffles import brief_shuffles
from starmart.session import fresh_dir

WORDS = 5
SIMILARITY = 0.8
#: Counters of the rarity table, which every task gets. Runs that share a counter share its count;
#: that can cost candidates, never results.
COUNTERS = 1 << 16
#: Bits of a run's hash that are matched; equal hashes of unequal runs fail the verification.
MATCHED = np.uint64((1 << 48) - 1)
#: Bits of the tables that pick out runs and lines before a shuffle: 16 MB, whatever the input.
TABLE_BITS = 1 << 27
#: A run's bit is named by the upper bits of what is matched; the lower ones chose its counter.
SLOT_SHIFT = np.uint64(48 - 27)
#: About how many runs a task compares at a time when it looks for repeated ones.
COMPARED = 1 << 20

_PLACES = np.random.default_rng(20).integers(1, 1 << 63, 1 << 12, np.uint64) | np.uint64(1)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slices(data: np.ndarray, most: int = 1 << 20) -> Iterator[np.ndarray]:
    """``data``, whose lines all end with a line feed, in parts of whole lines: ``most`` bytes at most, or one longer line."""
    ends, begin = np.flatnonzero(data == 10) + 1, 0
    while begin < len(data):
        end = ends[max(np.searchsorted(ends, begin + most, "right") - 1, np.searchsorted(ends, begin, "right"))]
        yield data[begin:end]
        begin = end


def _word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Words are read eight bytes at a time, so most of them at once."""
    eights = np.ndarray(len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=(1,))
    word = _mixed((eights[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _STEP)
    longer = np.flatnonzero(lengths > 8)
    if len(longer):
        more = (lengths[longer] - 1) // 8
        offsets = np.cumsum(more) - more
        place = np.arange(1, more.sum() + 1) - np.repeat(offsets, more)
        begin = np.repeat(starts[longer], more) + 8 * place
        left = np.minimum(np.repeat((starts + lengths)[longer], more) - begin, 8)
        rest = _mixed(_mixed(eights[begin] & _FIRST_BYTES[left]) + place.astype(np.uint64) * _STEP)
        word[longer] = _mixed(word[longer] + np.add.reduceat(rest, offsets))
    return word


def runs_of_words(lines: list[str] | np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Line number and hash of every run of ``words`` words; a shorter line is one run.

    ``lines`` may also be UTF-8 bytes in which every line ends with a line feed.
    """
    data = lines if isinstance(lines, np.ndarray) else np.frombuffer("".join(line.replace("\n", " ") + "\n" for line in lines).encode("utf-8"), np.uint8)
    space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    word = _word_hashes(data, starts, ends - starts)
    last = np.searchsorted(starts, np.flatnonzero(data == 10))
    count = np.diff(last, prepend=0)
    run, whole = np.zeros(len(word), np.uint64), np.ones(len(word), bool)
    for k in range(min(words, len(word))):
        run[: len(word) - k] += _PLACES[k] * word[k:]
    for k in range(1, words):
        whole[last[last >= k] - k] = False
    short = (count > 0) & (count < words)
    first, count_short = (last - count)[short], count[short]
    run[first], whole[first] = 0, True
    for k in range(words - 1):
        inside = first[count_short > k]
        run[inside] += _PLACES[k] * word[inside + k]
    return np.repeat(np.arange(len(count)), np.where(count > 0, np.maximum(count - words + 1, 1), 0)), _mixed(run[whole])


def _packed(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Numbers of 64 bits as binary values, each up to one of ``ends``."""
    offsets = np.concatenate([[0], ends * 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(numbers))])


def _unpacked(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all values of a :func:`_packed` column, and how many each value has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint64), np.fromiter(map(len, values), np.int64, len(values)) // 8


def _signatures(counts: np.ndarray, words: int, similarity: float):
    """Per line: a digest of its runs, how many it has, and its rarest ones that must be matched."""
    rarity = np.empty(COUNTERS, np.uint64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("content").to_pylist()
            data = np.frombuffer(b"".join(texts), np.uint8)
            lines_of = np.array([text.count(b"\n") for text in texts], np.int64)
            owner, number = np.repeat(np.arange(len(texts)), lines_of), np.arange(lines_of.sum()) - np.repeat(np.cumsum(lines_of) - lines_of, lines_of)
            seen = 0
            for part in slices(data):
                line, run = runs_of_words(part, words)
                # One number to sort by: line, rarity of the run, and the bits of its hash that chose no counter.
                key = line.astype(np.uint64) << np.uint64(44) | rarity[run % np.uint64(COUNTERS)] << np.uint64(28) | run >> np.uint64(36)
                order = np.argsort(key)
                line, run = line[order], run[order]
                new = np.concatenate([[True], (line[1:] != line[:-1]) | (run[1:] != run[:-1])])[: len(line)]
                line, run = line[new], run[new]
                starts = np.flatnonzero(np.diff(line, prepend=-1))
                filled, sizes = line[starts] + seen, np.diff(starts, append=len(line))
                seen += np.count_nonzero(part == 10)
                if not len(filled):
                    continue
                halves = [np.add.reduceat(_mixed(run * np.uint64(factor) + np.uint64(half)), starts) for half, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))]
                needed = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
                rarest = run[np.arange(len(run)) - np.repeat(starts, sizes) < np.repeat(needed, sizes)] & MATCHED
                digests = _packed(np.stack(halves, axis=1), np.arange(2, 2 * len(filled) + 1, 2))
                made = [batch.column("id").take(pa.array(owner[filled])), pa.array(number[filled].astype(np.int32)), digests, pa.array(sizes.astype(np.int32)), _packed(rarest, np.cumsum(needed))]
                yield pa.RecordBatch.from_arrays(made, ["id", "line", "digest", "size", "rarest"])

    return sign


def _bit_table(slots: DataFrame, slot: Column) -> np.ndarray:
    """Words of 64 bits, with the bit of every ``slot`` (below ``TABLE_BITS``) set."""
    with brief_shuffles(slots.sparkSession):
        words = slots.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def _repeated_runs(signed: DataFrame, runs: int) -> np.ndarray:
    """Words of 64 bits, with the bit of every run set that is among the rarest of several lines.

    Each part of the table is made by itself, from packed runs. The more ``runs`` all lines have, of which
    the rarest are a fraction, the more parts there are, so that none has many more than ``COMPARED``.
    """
    parts_log = min(max(8, (runs // (4 * COMPARED)).bit_length()), 20)
    shift, width = np.uint64(48 - parts_log), TABLE_BITS >> parts_log

    def by_part(runs: list[np.ndarray]) -> pa.RecordBatch:
        run = np.sort(np.concatenate(runs))
        # Two of a kind show that a run is repeated, however many there are.
        run = run[np.concatenate([[True, True], run[2:] != run[:-2]])[: len(run)]]
        part, starts = np.unique(run >> shift, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), _packed(run, np.append(starts[1:], len(run)))], ["part", "runs"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(_unpacked(batch.column("rarest"))[0])
            size += len(held[-1])
            if size >= COMPARED:
                yield by_part(held)
                held, size = [], 0
        if size:
            yield by_part(held)

    def repeated(group: pa.Table) -> pa.Table:
        run = np.sort(_unpacked(group["runs"])[0])
        bits = np.zeros(width, bool)
        bits[(run[1:][run[1:] == run[:-1]] >> SLOT_SHIFT) % np.uint64(width)] = True
        return pa.table({"part": group["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    with brief_shuffles(signed.sparkSession):
        made = signed.select("rarest").mapInArrow(dealt, "part int, runs binary").groupBy("part").applyInArrow(repeated, "part int, bits binary").toArrow()
    table = np.zeros((1 << parts_log, width // 8), np.uint8)
    for part, bits in zip(made["part"].to_pylist(), made["bits"].to_pylist()):
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1).view(np.uint64)


def _is_set(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots // 64] >> (slots % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def _verified(words: int, similarity: float):
    def runs(line: str) -> set[tuple[bytes, ...]]:
        parts = line.encode("utf-8").split()
        return {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))}

    @F.pandas_udf("boolean")
    def similar(ones: pd.Series, others: pd.Series) -> pd.Series:
        found = []
        for one, other in zip(map(runs, ones), map(runs, others)):
            shared = len(one & other)
            found.append(shared >= similarity * (len(one) + len(other) - shared) - 1e-9)
        return pd.Series(found, dtype=bool)

    return similar


def later_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``(id, line)`` of every line that an earlier line matches.

    Lines are what ``\\n`` parts, numbered from 0, and their order is that of id and number; ids are
    whole numbers, and a NULL id comes first. Lines without words match nothing. Rows with the same
    id share their decisions.
    """
    shorten_batches()
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    path = fresh_dir(spark, "line-dedup")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("content")).where("content IS NOT NULL")
    lines = texts.select("id", F.posexplode(F.split("content", "\n")).alias("line", "content"))
    # With a line feed after the last line too, the texts of a batch can be read as one.
    ended = texts.select("id", F.concat("content", F.lit("\n")).cast("binary").alias("content"))

    def kept(df: DataFrame, name: str) -> DataFrame:
        with brief_shuffles(spark):
            df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(np.frombuffer(b"".join(batch.column("content").to_pylist()), np.uint8)):
                _, run = runs_of_words(part, words)
                counts += np.bincount((run % np.uint64(COUNTERS)).view(np.int64), minlength=COUNTERS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["counter", "runs"])

    counted = ended.select("content").mapInArrow(count_runs, "counter bigint, runs bigint").groupBy("counter").agg(F.sum("runs").alias("runs"))
    counts = np.zeros(COUNTERS, np.int64)
    for row in counted.collect():
        counts[row.counter] = row.runs
    signed = kept(ended.mapInArrow(_signatures(counts, words, similarity), f"id {kind}, line int, digest binary, size int, rarest binary"), "signed")

    # One number gives a line's place in the order, and its id and number back; a NULL id counts as 0.
    least, greatest, last, runs = (x or 0 for x in signed.agg(F.min("id"), F.max("id"), F.max("line"), F.sum("size")).first())
    whole = "bigint" if (greatest - least + 2) * (last + 1) < 1 << 63 else "decimal(38,0)"
    span = F.lit(last + 1).cast(whole)
    at = (F.coalesce(F.col("id").cast(whole) - F.lit(least - 1).cast(whole), F.lit(0).cast(whole)) * span + F.col("line")).cast(whole).alias("at")

    runs_met = spark.sparkContext.broadcast(_repeated_runs(signed, runs))

    def with_shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines that may share a run with another, and which runs those are."""
        for batch in batches:
            run, sizes = _unpacked(batch.column("rarest"))
            met = np.flatnonzero(_is_set(runs_met.value, (run >> SLOT_SHIFT).view(np.int64)))
            owner = np.repeat(np.arange(len(sizes)), sizes)[met]
            place, run = met - (np.cumsum(sizes) - sizes)[owner], run[met].view(np.int64)
            filled, sizes = np.unique(owner, return_counts=True)
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(run)], ["place", "run"])
            found = batch.select(["at", "digest", "size"]).take(pa.array(filled))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.ListArray.from_arrays(ends, runs)], ["at", "digest", "size", "runs"])

    met = signed.select(at, "digest", "size", "rarest").mapInArrow(with_shared_runs, f"at {whole}, digest binary, size int, runs array<struct<place: int, run: bigint>>")
    met = kept(met, "met")
    distinct = kept(met.groupBy("digest").agg(F.min("at").alias("at"), F.first("size").alias("size"), F.first("runs").alias("runs")), "distinct")
    repeated = met.select("at", "digest").join(distinct.select("digest", F.col("at").alias("first")), "digest").where("at != first")

    entries = distinct.select("at", "size", F.inline("runs"))
    shared = entries.groupBy("run").agg(F.min(F.struct("at", "size", "place")).alias("head"), F.max("at").alias("latest")).where("head.at != latest")
    matched = kept(entries.join(shared.select("run", "head"), "run"), "matched")

    slot = F.pmod(F.xxhash64("at"), F.lit(TABLE_BITS))
    lines_met = spark.sparkContext.broadcast(_bit_table(matched, slot))

    def of_matched_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["at", "content"]).filter(pa.array(_is_set(lines_met.value, batch.column("slot").to_numpy())))

    texts_met = lines.select(at, "content").withColumn("slot", slot).mapInArrow(of_matched_lines, f"at {whole}, content string")
    content = kept(texts_met.join(matched.select("at").distinct(), "at").dropDuplicates(["at"]), "content")

    def alike(other_size: Column, other_place: Column) -> Column:
        """Whether lengths, and what follows the shared run in both lines, allow the similarity."""
        size, least_common = F.col("size"), F.lit(similarity / (1 + similarity)) * (F.col("size") + other_size) - 1e-9
        in_reach = F.least(size - F.col("place"), other_size - other_place) >= least_common
        return (F.least(size, other_size) >= similarity * F.greatest(size, other_size) - 1e-9) & in_reach

    def similar(pairs: DataFrame) -> DataFrame:
        """The later line of every pair that the words confirm."""
        one, other = (content.select(F.col("at").alias(a), F.col("content").alias(f"{a}_content")) for a in ("at", "earlier"))
        read = pairs.distinct().join(one, "at").join(other, "earlier")
        return read.where(_verified(words, similarity)("at_content", "earlier_content")).select("at").distinct()

    later = matched.where("at != head.at")
    settled = kept(similar(later.where(alike(F.col("head.size"), F.col("head.place"))).select("at", F.col("head.at").alias("earlier"))), "settled")
    open_lines = later.join(settled, "at", "left_anti")
    # Lines that may be alike are of one class of lengths or of neighbouring ones, so a run that many lines share is split by class.
    length_class = F.floor(F.log("size") / F.lit(1e-6 - math.log(similarity)))
    others = matched.select("run", F.col("at").alias("earlier"), F.col("size").alias("other_size"), F.col("place").alias("other_place"), length_class.alias("lengths"))
    open_lines = open_lines.withColumn("lengths", F.explode(F.sequence(length_class - 1, length_class + 1)))
    in_order = (F.col("earlier") < F.col("at")) & (F.col("earlier") != F.col("head.at"))
    candidates = open_lines.join(others, ["run", "lengths"]).where(in_order & alike(F.col("other_size"), F.col("other_place")))
    # A line that repeats a removed one exactly is among the repeated lines already.
    gone = kept(repeated.select("at").unionAll(settled).unionAll(similar(candidates.select("at", "earlier"))), "gone")
    line = F.col("at") % span
    place = F.expr(f"at div cast({last + 1} as {whole})")
    identity = F.when(place > 0, place.cast(whole) + F.lit(least - 1).cast(whole)).cast(kind)
    return gone.distinct().select(identity.alias("id"), line.cast("int").alias("line"))


def deduplicate_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that an earlier line of any document matches.

    Every row and column stays; only the text changes, and a text may end up empty. NULL texts stay
    NULL, and an empty table stays empty. Rows that share an id, or have none, are documents of their own.
    See :func:`later_lines` for what counts as a match.
    """
    columns, (docs, id_col) = docs.columns, with_own_keys(docs, id_col)
    gone = later_lines(docs, id_col=id_col, text_col=text_col, words=words, similarity=similarity)
    by_id = gone.groupBy(F.col("id").alias("__id")).agg(F.collect_list("line").alias("__gone"))
    text = F.col(f"`{text_col}`")
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("__gone", i))
    changed = F.when(F.col("__gone").isNull(), text).otherwise(F.array_join(left, "\n"))
    joined = docs.join(by_id, F.col(f"`{id_col}`").eqNullSafe(F.col("__id")), "left")
    return joined.select(*[changed.alias(c) if c == text_col else F.col(f"`{c}`") for c in columns])
