"""Each corpus operator against a brute-force version or the library, on small rows with odd ones.

All texts, URLs and secrets here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash

import corpus_pipeline
from starmart.llm import byte_bpe, embedding_dedup, exact_dedup, language_id, line_dedup, secret_scan, simhash_dedup, source_mix, token_counts, url_filter
from starmart.llm.components import roots_of

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LONG = "alpha beta gamma delta epsilon zeta eta theta iota kappa " * 300
TEXTS = [
    (5, "One  two\tthree\nfour five six seven", "a"), (2, "One two three four five six seven", "a"), (2, "One two three four five six seven", "a"),
    (7, None, None), (1, "", "b"), (9, LONG, "b"), (11, LONG + "omega", "b"), (None, "x ▁ <s> é中\x00 'll  ", "c"), (4, "password = 'Ab12+/x' AKIA" + "A1" * 9 + " token:abc", "c"),
]
SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns named like results must do no harm.
    return spark.createDataFrame([(*r, "x", 1) for r in TEXTS], SCHEMA + ", keep_id string, n_tokens int")


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    for made in (exact_dedup.exact_duplicates(none), simhash_dedup.near_duplicates(none), line_dedup.deduplicate_lines(none), source_mix.mix_sources(none),
                 token_counts.count_tokens(none, PIECES), byte_bpe.round_trip(none, RANKS), secret_scan.scan_versions(none, f"{tmp_path}/ledger")):
        assert made.count() == 0


def test_token_counts_and_byte_ids_equal_the_libraries(docs):
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted((r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, PIECES).collect())
    assert got == sorted((len((t or "").encode()), len(pieces.encode(t or ""))) for _, t, _ in TEXTS)
    got = sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in byte_bpe.round_trip(docs, RANKS).collect())
    sha = lambda b: hashlib.sha256(b).hexdigest()
    ids = [library.encode_ordinary(t or "") for _, t, _ in TEXTS]
    assert got == sorted((len(i), sha(",".join(map(str, i)).encode()), sha((t or "").encode())) for i, (_, t, _) in zip(ids, TEXTS))
    codec, pick = byte_bpe.ByteBpe(ranks), random.Random(1)
    for _ in range(2000):
        text = "".join(pick.choice("ab 's  \n\té中0!\x1c\x85　") for _ in range(pick.randrange(50)))
        assert codec.encode(text) == library.encode_ordinary(text) and codec.decode(codec.encode(text)) == text.encode()


@pytest.mark.parametrize("remembered", [3, 400_000])
def test_new_words_of_many_texts_are_merged_together(monkeypatch, remembered):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", remembered)
    with open(RANKS, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(2)
    texts = [None, "", "ends with space ", *["".join(pick.choice("abcth 's  \n\té中0!\x1c\x85　") for _ in range(pick.randrange(60))) for _ in range(2000)]]
    assert list(byte_bpe.ByteBpe(ranks).encode_all(texts)) == [library.encode_ordinary(t or "") for t in texts]

    words = ["start " + " ".join("".join(pick.choice("abcdeth'é,") for _ in range(pick.randrange(1, 30))) for _ in range(50)) for _ in range(20)]
    alone, merge = [], byte_bpe.merge_bytes
    monkeypatch.setattr(byte_bpe, "merge_bytes", lambda piece, ranks: alone.append(piece) or merge(piece, ranks))
    assert list(byte_bpe.ByteBpe(ranks).encode_all(words)) == [library.encode_ordinary(t) for t in words]
    assert remembered == 3 or not alone


def test_exact_duplicates_keep_the_smallest_id(docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) and sum(r.kept for r in rows) == 6
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} >= {(5, 2, 3), (2, 2, 3), (7, 1, 2), (1, 1, 2), (9, 9, 1), (None, None, 1)}


def test_a_group_over_many_ranges_is_joined_up(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = exact_dedup.exact_duplicates(spark.range(4000).selectExpr("id AS doc_id", "if(id % 4 = 0, cast(id AS string), 'same') AS text")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id % 4} == {(1, 3000)} and sum(r.kept for r in rows) == 1001


def test_secrets_are_found_once_per_blob_and_rule_version(spark, docs, tmp_path):
    path = f"{tmp_path}/ledger"
    spans = {r.doc_id: r.found for r in secret_scan.scan_versions(docs, path).select("doc_id", secret_scan.listed_spans("spans").alias("found")).collect()}
    assert spans[4] == "assign:0:19,access:21:43" and spans[7] == ""
    blobs = spark.read.parquet(path).count()
    secret_scan.scan_unseen(docs, path)
    assert spark.read.parquet(path).count() == blobs
    raised = (secret_scan.Rule("assign", 2, "token:[a-z]+"), *secret_scan.RULES[1:])
    again = secret_scan.scan_versions(docs, path, rules=raised).where("doc_id = 4").select(secret_scan.listed_spans("spans")).first()[0]
    assert again == "access:21:43,assign:44:53"


def test_simhash_groups_equal_brute_force(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    texts = [[pick.choice(words) for _ in range(200)] for _ in range(60)]
    texts += [[*t[:i], "changed", *t[i + 1 :]] for t in texts for i in (0, 90)]
    rows = [*((i, " ".join(t)) for i, t in enumerate(texts)), (900, None), (901, " \n"), (902, "Two words")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    values = np.array([int(got[i][0], 16) for i, _ in rows], np.uint64)
    h = xxhash.xxh64_intdigest(b"two words", 42)
    assert got[902][0] == f"{h:016x}" and got[901] == ("0" * 16, 900)
    near, ids = np.bitwise_count(values[:, None] ^ values[None]) <= 3, np.array([i for i, _ in rows])
    least = ids.copy()
    for _ in rows:
        least = np.where(near, least, 10**6).min(axis=1)
    assert [got[i][1] for i in ids] == least.tolist()


def test_embedding_links_equal_brute_force(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(40, 16))
    vectors = np.concatenate([base, base + 0.08 * pick.normal(size=base.shape), base[:5], 2 * base[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 40 else (i - 40) % 40 % 2) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (501, [0.0] * 16, 1), (502, [float("nan")] * 16, 1), (503, base[0].tolist(), None), (504, [None] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    assert [got[i][0] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i] == (0, i) for i, _, _ in odd)


def test_embedding_groups_hold_together_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 12)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 10)
    # A path of 40 vectors whose links all lead from one cell to another, and 8 vectors without links.
    side, ends = np.zeros((48, 48)), np.eye(48)
    side[:40:2, 0] = 1
    side[1:40:2, :2] = side[40:, :2] = 0.9, 0.19**0.5
    ends[np.arange(1, 40), np.arange(39)] = 1
    vectors = np.concatenate([side, ends / np.linalg.norm(ends, axis=1, keepdims=True)], axis=1)
    rows = [(100 * label + i, v.tolist(), label) for label in range(40) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = embedding_dedup.near_duplicates(table, least_cosine=0.6).collect()
    wrong = {r.vec_id // 100 for r in found if r.component_id % 100 != (0 if r.vec_id % 100 < 40 else r.vec_id % 100)}
    assert len(found) == len(rows) and not wrong


def test_later_lines_equal_brute_force(spark):
    pick = random.Random(5)
    lines = [" ".join(pick.choice("abcdefgh") * 3 for _ in range(pick.choice((2, 12, 40)))) for _ in range(60)]
    lines += [re.sub(r"^\w+", "new", pick.choice(lines)) for _ in range(60)] + ["", " "]
    rows = [(i, "\n".join(pick.sample(lines, 4))) for i in range(60)] + [(77, None)]
    runs = lambda line: {tuple(w[i : i + 5]) for w in [line.split()] for i in range(max(1, len(w) - 4))}
    seen, want = [], set()
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            if line.split():
                one = runs(line)
                if any(len(one & other) >= 0.8 * len(one | other) - 1e-9 for other in seen):
                    want.add((i, n))
                seen.append(one)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {(r.id, r.line) for r in line_dedup.later_lines(docs).collect()} == want
    assert line_dedup.deduplicate_lines(docs).count() == len(rows)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 90 + 1), f"s{i % 5}" if i % 7 else None) for i in range(3000)] + [(1, None, "s1"), (1, "", "s1")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mix.mix_sources(docs).select("doc_id", "source", "mix.*").toPandas()
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    sources = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    assert (sources["taken"] - sources["target"]).abs().max() <= 32
    again = source_mix.mix_sources(docs.repartition(7)).select("doc_id", "source", "mix.*").toPandas()
    order = ["doc_id", "size", "taken"]
    assert mixed.sort_values(order)[order].to_numpy().tolist() == again.sort_values(order)[order].to_numpy().tolist()
    plan = source_mix.mix_sources(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_long_documents_of_a_light_source_stay_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_WORDS", 1000)
    short = [("w " * 400, f"s{i:02}") for i in range(12) if i != 1 for _ in range(44 * (3, 1, 2)[i % 3])]
    rows = [(i, *row) for i, row in enumerate([("w " * 1500, "s01")] * 100 + short)]
    docs = spark.createDataFrame(rows, SCHEMA)
    target = source_mix.mix_sources(docs).where("source = 's01'").first().mix.target
    assert target < 0.25 * 150_000
    assert 1500 * corpus_pipeline.mix_to_weights(spark, docs, "").where("source = 's01'").count() == pytest.approx(target, rel=0.4)


def test_url_rules_and_models(spark):
    urls = [f"http://good{i}.example/read/{i}" for i in range(60)] + [f"http://spam{i}.test/win/{i}" for i in range(60)]
    rows = [*enumerate(urls), (200, None), (201, "no host"), (202, "HTTP://Sub.GOOD.example?x"), (203, "http://good77.other/read/7"), (204, "http://spam77.other/win/7")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, [("example/", "allow"), ("test/", "block")]).collect()}
    assert (got[202].host, got[202].path, got[202].rule) == ("sub.good.example", "", None) and (got[201].host, got[200].path) == ("", "")
    assert got[3].rule == "example/" and (got[203].verdict, got[204].verdict) == ("allow", "block")


def test_url_models_learn_from_every_ruled_url(spark):
    """Each of 40 rare words stands in a single rejected URL among thousands."""
    pick = random.Random(3)
    rare = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(40)]
    urls = [f"http://{kind}/{i}" for i in range(6_000) for kind in ("a.example", "b.test")] + [f"http://b.test/{word}" for word in rare]
    rows = [*enumerate(urls), *enumerate((f"http://c.other/{word}" for word in rare), 100_000)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), [("example/", "allow"), ("test/", "block")])
    assert [r.verdict for r in judged.where("page_id >= 100000").collect()] == ["block"] * 40


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_id.learn_languages(docs.where("doc_id % 4 != 2"))
    held = docs.where("doc_id % 4 = 2")
    judged = held.select("lang", language_id.language_of(held["text"], model, docs).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in judged) >= 0.98 * len(judged)
    assert model.nearest(None) == model.nearest("12 !?") == ("und", 0.0, True) and model.nearest("Привет, как дела")[2]


def test_lines_that_share_one_run_are_compared_within_their_lengths(spark):
    pick = random.Random(6)
    shared = "this passage stands in all of them"
    grown = [" ".join([shared, *(f"w{k}" for k in range(pick.choice((3, 4, 5, 9, 12, 15, 30, 37))))]) for _ in range(40)]
    rows = [(i, line + pick.choice(("", " end", f" own{i}"))) for i, line in enumerate(grown)]
    runs = lambda line: {tuple(w[i : i + 5]) for w in [line.split()] for i in range(max(1, len(w) - 4))}
    alike = lambda one, other: len(one & other) >= 0.8 * len(one | other) - 1e-9
    want = {i for i, line in rows if any(alike(runs(line), runs(other)) for _, other in rows[:i])}
    found = line_dedup.later_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.id for r in found} == want and 0 < len(want) < len(rows)
