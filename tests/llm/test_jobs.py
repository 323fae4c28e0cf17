"""The corpus jobs over a folder of small tables, each against a plain version written from its definition.

All texts, URLs and secrets here are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from starmart.llm import jobs

SPACE = r"[\x20\x09-\x0D]+"
SOURCES = ["web", "books", "\uffee", "\U0001f600", "code", "Web", "", None]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up_texts() -> list[str | None]:
    pick = random.Random(11)
    secrets = ["password", "PassWD", "\u017fecret", "token", "api_key", "APIKEY", '"', "'", " ", ":", "=", "Ab1/+_.=-", "hunter2", "AKIA", "AKIA" + "Q7" * 8,
               "AKIA" + "Q7" * 7, "0123456789abcdef" * 2, "deadbeef" * 2, "\U0001f600", "é", "\n"]
    words = [pick.choice("abcdefgh") * 2 + pick.choice("aeiouÉ") for _ in range(60)]
    prose = [[pick.choice(words) for _ in range(150)] for _ in range(40)]
    texts = ["".join(pick.choice(secrets) for _ in range(pick.randrange(30))) for _ in range(300)]
    texts += [" ".join(p) for p in prose] + ["\t\n ".join(p) for p in prose[:9]] + [" ".join(["Changed", *p[1:]]) for p in prose]
    return texts + [None, None, "", " ", "\x0b", "\xa0", "one", "One two", "one two THREE", "one two three four " * 5_000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick, path = random.Random(12), tmp_path_factory.mktemp("tables")
    texts = made_up_texts()
    ids = pick.sample(range(10_000), len(texts))
    rows = [(i, text, pick.choice(SOURCES[:3]) if pick.random() < 0.7 else pick.choice(SOURCES), "x") for i, text in zip(ids, texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return str(path), {i: (text, source) for i, text, source, _ in rows}


def by_id(table) -> dict:
    rows = table.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def base_secrets(text: str) -> list[tuple[int, int, str, int]]:
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets(spark, folder):
    path, docs = folder
    got = by_id(jobs.secrets(spark, path))
    assert got.keys() == docs.keys()
    for i, (text, _) in docs.items():
        base = base_secrets(text or "")
        kinds = Counter(kind for _, _, kind, _ in base)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in base]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == (kinds["assign"], kinds["access"], kinds["hex"]), text
        assert got[i].base_sha256 == sha(",".join(listed)) and set(listed) <= set(got[i].spans.split(",")), text


def test_exact_duplicates(spark, folder):
    path, docs = folder
    groups = defaultdict(list)
    for i, (text, _) in docs.items():
        groups[re.sub(SPACE, " ", text or "")].append(i)
    want = {i: (min(ids), len(ids), i == min(ids), sha(text)) for text, ids in groups.items() for i in ids}
    got = by_id(jobs.exact_duplicates(spark, path))
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == want


def test_source_targets(spark, folder):
    path, docs = folder
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, (text, _) in docs.items()}
    sizes = Counter()
    for i, (_, source) in docs.items():
        sizes[source] += words[i]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: (3, 1, 2)[place % 3] for place, source in enumerate(order)}
    # Share out by weight again and again, until nobody is above the limit.
    targets, left, free = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-9 and free:
        total = sum(weights[s] for s in free)
        for source in free:
            targets[source] += left * weights[source] / total
        left = sum(max(0.0, targets[s] - 2 * sizes[s]) for s in free)
        targets = {s: min(t, 2.0 * sizes[s]) for s, t in targets.items()}
        free = {s for s in free if targets[s] < 2 * sizes[s]}
    got = by_id(jobs.source_mixture(spark, path))
    assert {i: (r.size, r.source_size) for i, r in got.items()} == {i: (words[i], sizes[source]) for i, (_, source) in docs.items()}
    assert all(got[i].target == pytest.approx(targets[source]) for i, (_, source) in docs.items())
    taken = Counter()
    for i, (_, source) in docs.items():
        assert 0 <= got[i].taken <= 2 * words[i]
        taken[source] += got[i].taken
    assert all(abs(taken[s] - targets[s]) <= 64 for s in order)


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark, folder):
    path, docs = folder
    ids = sorted(docs)
    prints = np.array([fingerprint(docs[i][0] or "") for i in ids], np.uint64)
    near, least = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3, np.array(ids)
    for _ in ids:
        least = np.where(near, least, 10**6).min(axis=1)
    got = by_id(jobs.simhash_near_duplicates(spark, path))
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in zip(ids, prints.tolist())}
    assert {i: r.component_id for i, r in got.items()} == dict(zip(ids, least.tolist()))


def test_url_rules(spark, tmp_path):
    pick = random.Random(13)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "a.www.example.com", "badexample.com", "com", "x.net", "net", "y.org", "com.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/a", "/EN/a", "/fr/", "/es/b/en/", "//en/", "?x=/en/", "#/en/", "/fr?q=a://b/c", "/en/#a?b"]
    urls = [scheme + host + path for scheme in ("http://", "HTTPS://", "://", "") for host in hosts for path in paths] + [None, "", "http:/x.com/", "a://b.com/://c.net/es/"]
    pick.shuffle(urls)
    spark.createDataFrame([*enumerate(urls)], "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = by_id(jobs.judged_urls(spark, str(tmp_path)))
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        _, found, rest = (url or "").partition("://")
        host = re.match("[^/?#]*", rest)[0] if found else ""
        path = re.match("[^?#]*", rest[len(host):])[0] if found else ""
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = []
        for rule, verdict in jobs.URL_RULES:
            of_host, slash, of_path = rule.partition("/")
            if f".{host}".endswith(f".{of_host}") and path.startswith(slash + of_path):
                fitting.append((len(rule), rule, verdict))
        _, rule, verdict = max(fitting, default=(0, None, None))
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block"), url


def test_languages_are_learned_only_from_what_is_not_held_out(spark, tmp_path):
    pick = random.Random(14)
    letters = {"aa": "abcdefg", "bb": "nopqrst", "hidden": "uvwxyz"}
    text = lambda lang: " ".join("".join(pick.choice(letters[lang]) for _ in range(5)) for _ in range(30))
    held = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    # The third language occurs in held-out documents alone, so that nothing can have learned it.
    langs = [pick.choice(("aa", "bb", "hidden") if held(i) else ("aa", "bb")) for i in range(300)]
    rows = [(i, text(lang), lang if i % 11 else None) for i, lang in enumerate(langs)] + [(500, None, "aa"), (501, "12 !?", "bb"), (502, "", None)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(jobs.document_languages(spark, str(tmp_path)))
    assert {i: r.held_out for i, r in got.items()} == {i: held(i) for i, _, _ in rows}
    assert all(got[i].lang_pred == lang for i, lang in enumerate(langs) if lang != "hidden")
    assert {r.lang_pred for r in got.values()} == {"aa", "bb", "und"} and all(0 <= r.score <= 1 for r in got.values())
    assert {i for i, r in got.items() if r.lang_pred == "und"} >= {500, 501, 502}


def test_empty_tables(spark, tmp_path):
    schemas = {"documents": "doc_id bigint, text string, lang string, source string", "pages": "page_id bigint, url string", "embeddings": "vec_id bigint, embedding array<double>, label int"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.secrets, jobs.exact_duplicates, jobs.embedding_near_duplicates, jobs.document_tokens, jobs.deduplicated_lines, jobs.judged_urls, jobs.source_mixture,
                jobs.simhash_near_duplicates, jobs.byte_tokens, jobs.document_languages, jobs.whitened_embeddings, jobs.compressed_vectors, jobs.repeated_passages_removed):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
