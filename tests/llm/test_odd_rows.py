"""Short lines, repeated and missing ids, vectors of several lengths, many languages, and the pipeline's stages.

All texts and vectors are made up for the tests.
"""

import hashlib
import random
import re
import time

import numpy as np
import pytest

import corpus_pipeline
from starmart.llm import embedding_dedup, language_id, line_dedup, secret_scan, simhash_dedup
from starmart.session import Workspace

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def runs(line: str, words: int = 5) -> set[tuple[str, ...]]:
    parts = line.split()
    return {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()


@pytest.mark.parametrize("count", range(7))
def test_runs_of_short_texts(count):
    short = " ".join(f"w{i}" for i in range(count))
    for lines in ([short], ["a b c d e f g", short], ["", short, " "]):
        line, run = line_dedup.runs_of_words(lines)
        assert [len({int(r) for r in run[line == i]}) for i in range(len(lines))] == [len(runs(text)) for text in lines]


def test_words_of_every_length_tell_runs_apart():
    pick = random.Random(4)
    words = ["a", "a\0", "\0", "é" * 9, *("q" * n for n in range(1, 40)), "q" * 8 + "r", "r" + "q" * 8, "q" * 16 + "r" * 8, "q" * 8 + "r" * 8 + "q" * 8]
    lines = [pick.choice(["", " ", "\t"]).join(["", *(pick.choice(words) + pick.choice([" ", "  ", "\r"]) for _ in range(pick.randrange(12)))]) for _ in range(3_000)]
    line, run = line_dedup.runs_of_words(lines)
    want = [tuple(w[k : k + 5]) for w in (re.findall(r"[^\x20\x09-\x0D]+", text) for text in lines) for k in range(max(min(len(w), 1), len(w) - 4))]
    assert len(want) == len(run) and len(set(zip(want, run.tolist()))) == len(set(want)) == len(set(run.tolist()))
    assert line.tolist() == sorted(line.tolist())


def test_runs_cost_little_more_than_parting_words():
    pick = random.Random(5)
    lines = [" ".join("".join(pick.choices("abcdefgh", k=pick.randrange(2, 10))) for _ in range(30)) for _ in range(5_000)]

    def seconds(work) -> float:
        begin = time.process_time()
        work()
        return time.process_time() - begin

    parted = min(seconds(lambda: [line.encode().split() for line in lines]) for _ in range(9))
    assert min(seconds(lambda: line_dedup.runs_of_words(lines)) for _ in range(9)) < 2 * parted


def test_short_lines_at_the_end_of_a_batch(spark):
    long = "\n".join(" ".join(f"w{i}-{k}" for k in range(8)) for i in range(1_000))
    rows = [(1, f"{long}\nthank you", "x", "a", 1), (2, "thank you\nx y z", "x", "a", 1), (3, "x y z", "x", "a", 1)]
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {1: f"{long}\nthank you", 2: "x y z", 3: ""}


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    seen = "one two three four five six"
    texts = [(1, seen), (4, f"another line\n{seen}"), (4, "first\nthis one is unique and stays"), (None, "b\nalso unique"), (None, f"c\n{seen}"), (None, None)]
    docs = spark.createDataFrame([(i, t, "x", "a", 1) for i, t in texts], DOCUMENTS)
    made = line_dedup.deduplicate_lines(docs)
    # The row without an id comes first, so its line is the one that stays.
    assert made.columns == docs.columns
    assert sorted(str(r.text) for r in made.collect()) == sorted(["", "another line", "first\nthis one is unique and stays", "b\nalso unique", f"c\n{seen}", "None"])


def test_vectors_of_every_length_are_compared(spark):
    pick = np.random.default_rng(6)
    base = {length: pick.normal(size=(20, length)) for length in (6, 9)}
    vectors = [v.tolist() for points in base.values() for v in (*points, *(points[:8] * 3))] + [[], None]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = [None if not v else np.array(v) / np.linalg.norm(v) for v in vectors]
    near = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= 0.98
    links = [[j for j, b in enumerate(unit) if i != j and near(a, b)] for i, a in enumerate(unit)]
    assert [got[i][0] for i in range(len(vectors))] == list(map(len, links))
    assert all(got[i][1] == min([i, *found]) for i, found in enumerate(links))


def test_the_rarest_of_many_languages_is_learned(spark):
    word = lambda i: "".join(chr(0x4E00 + 7 * i + k) for k in range(5))  # letters of its own for every language
    rows = [(2 * i + k, f"{word(i)} {word(i)}", f"l{i:04}") for i in range(1_050) for k in range(2)] + [(5_000, f"{word(2_000)} {word(2_000)}", "rare")]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.nearest(word(2_000))[0] == "rare" and model.nearest(word(77))[0] == "l0077"


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_path):
    pick = random.Random(8)
    words = [pick.choice("abcdefgh") * 2 + pick.choice("aeiou") for _ in range(60)]
    text = lambda: " ".join(pick.choice(words) for _ in range(80))
    first, second = text(), text()
    rows = [(i, text(), "x", f"s{i % 3}", 1) for i in range(40)] + [(70, first, "x", "s1", 1)] * 2 + [(None, second, None, None, None)] * 2 + [(80, None, "x", "s1", 0), (81, "", None, "s2", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns and sorted(r.text or "" for r in left.collect()).count(first) == 1
    assert [r.text for r in left.collect()].count(second) == 1 and left.count() == 43
    coded = corpus_pipeline.encode_to_tokens(spark, docs, "").where("doc_id = 70").first()
    assert coded.decoded_sha256 == hashlib.sha256(first.encode()).hexdigest() and len(coded.token_ids) == coded.n_tokens > 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        assert stage(spark, docs, "").count() <= 2 * len(rows), name


def test_full_shards_are_dealt_out_again(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "FULL_SHARD", 150)
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", 50)
    monkeypatch.setattr(simhash_dedup, "SAMPLED", 600)
    pick = np.random.default_rng(9)
    # Fingerprints that agree on one half nearly all, so that the first tree cannot part them.
    points = pick.integers(0, 1 << 32, 700, np.uint64) | np.uint64(5 << 40)
    points = np.concatenate([points, points[:200] ^ (np.uint64(1) << pick.integers(0, 64, 200, np.uint64)) ^ np.uint64(2)])
    dealt = spark.createDataFrame([(int(p), 1, "0") for p in points.view(np.int64)], "bits bigint, half int, shard string")
    work = Workspace(spark, "test-shards")
    shards = simhash_dedup._dealt_again(dealt, 3, work).toPandas().groupby("shard")["bits"].apply(set)
    assert len(shards) > 3 and max(map(len, shards)) < 900
    near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None]) <= 3)
    signed = points.view(np.int64)
    assert all(any({int(signed[a]), int(signed[b])} <= shard for shard in shards) for a, b in near if a < b)


def test_a_later_scan_takes_only_what_is_new(spark, tmp_path):
    docs = spark.createDataFrame([(1, "token: abcdef12"), (2, "token: abcdef12"), (3, None)], "doc_id bigint, text string")
    more = docs.unionAll(spark.createDataFrame([(4, "secret = made_up_value")], docs.schema))
    path = f"{tmp_path}/ledger"
    sizes = []
    for versions in (docs, docs, more, more):
        found = secret_scan.scan_versions(versions, path)
        sizes.append((spark.read.parquet(path).count(), found.where("size(spans) > 0").count()))
    assert sizes == [(2, 2), (2, 2), (3, 3), (3, 3)]
