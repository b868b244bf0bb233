"""Corpus operators against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from seriesqc.llm import exact, mixing, nearby, packing, passages, quality, secrets, sharding, tokens, vectors
from seriesqc.llm.graph import components

SCHEMA = "doc_id long, text string, lang string, source string, size int, key_a string, component string"


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, shared passages, odd texts, nulls and columns with clashing names."""
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(900)]
    word = lambda: rnd.choice(vocabulary)
    passage = [word() for _ in range(70)]
    texts = [" ".join(word() for _ in range(rnd.randint(1, 220))) for _ in range(60)]
    texts += [t.replace(" ", "\n ") for t in texts[:12]] + texts[:5]
    for text in texts[20:40]:
        words = text.split()
        words[len(words) // 2] = "edited"
        texts.append(" ".join(words))
    texts += [" ".join([word(), *passage[i:], word()]) for i in (0, 5, 18, 30)]
    texts += [" ".join(passage * 3), "word " * 9000, "", " \t\n", None, "x", "X", "ab c", "<|endoftext|>'s 12", "ÉTÉ, Straße×2 naïve÷ ÿÞ don't IT'S µm ½ ΑΣ İ e\u0301"]
    rows = [(i * 3 % 211, t, rnd.choice(["en", None]), rnd.choice("abcd"), 1, "k", "c") for i, t in enumerate(texts)]
    return rows + [(500, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def words(text):
    return re.findall("[^ \t-\r]+", text or "")


def test_exact_duplicates_keep_the_longest_original(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups["".join(words(text))].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact.exact_duplicates(docs).collect()} == expected
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_small_blocks_and_clashing_hashes_give_the_same_names(spark, docs):
    from pyspark.sql import functions as F

    def weak_at_first(block, attempt):
        return exact.block_hash(block if attempt else F.length(block), attempt)

    named = exact.text_names(docs, block_bytes=16, hashed=weak_at_first)
    groups = named.groupBy("text_sha256").agg(F.count_distinct("level", "name").alias("names"))
    assert groups.where("names > 1").isEmpty()
    assert named.select("level", "name").distinct().count() == groups.count()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words((text or "").encode().lower().decode())
        sets[i] = {tuple(w[j : j + 3]) for j in range(max(len(w) - 2, min(len(w), 1)))}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = nearby.near_duplicates(docs, words=3, threshold=0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert sum(r.kept for r in found) == len(set(group.values()))


@pytest.mark.parametrize("window", [50, 1, 7, 33, 150])
def test_repeated_passages_match_brute_force(docs, rows, window):
    first, expected = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        gone = set()
        for p in range(len(w) - window + 1):
            if first.setdefault(tuple(w[p : p + window]), i) < i:
                gone.update(range(p, p + window))
        expected[i] = (len(w), " ".join(x for p, x in enumerate(w) if p not in gone))
    assert {r.doc_id: (r.n_words, r.kept) for r in passages.drop_repeated_passages(docs, window).collect()} == expected


def test_encoding_matches_the_library_and_files_come_back(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition, library = tokens.tokenizer_definition(path), Tokenizer.from_file(path)
    ids = {i: library.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    expected = {i: (x, library.decode(x, skip_special_tokens=False)) for i, x in ids.items()}
    assert {r.doc_id: (r.ids, r.decoded) for r in tokens.encode_documents(docs, definition).collect()} == expected
    packing.write_token_ids(docs, str(tmp_path / "ids"), definition, end_id=1, block_ids=500)
    raw = packing.read_token_ids(spark, str(tmp_path / "ids"), as_bytes=True).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in raw} == {i: [*x, 1] for i, x in ids.items()}
    start = 0
    for row in packing.read_token_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        assert (row.start, row.ids) == (start, [*ids[row.doc_id], 1])
        start += len(row.ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_bits_come_back_from_any_place(bits):
    ids = np.random.default_rng(0).integers(0, 1 << bits, 301, dtype="uint64").astype("<u4")
    data = packing.pack_bits(ids, bits)
    assert len(data) == -(-301 * bits // 8) and (packing.unpack_bits(data, bits, 40, 99) == ids[40:139]).all()


def test_secrets_are_found_with_and_without_trigrams(spark):
    # Credentials made up for the test.
    texts = ["é Token: 'abc123'", "password=x token=abcdef", "AKIA" + "B" * 16, "a" * 24, "ghp_" + "x1" * 20, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found == {
        0: [("assign", 2, 16)], 1: [("assign", 11, 23)], 2: [("access", 0, 20)], 3: [("hex", 0, 24)],
        4: [("github", 0, 44)], 5: [],
    }
    assert secrets.trigram_query("[0-9a-f]{24,}") == ()


def test_mix_meets_targets_and_shards_are_even(docs, rows):
    mixed = mixing.mix(mixing.document_sizes(docs)).collect()
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in mixed:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= max(largest.values()) for s in target)
    assert mixing.mix_documents(docs).columns == docs.columns

    placed = sharding.kd_shards(sharding.document_metadata(docs), 3).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_tables_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert quality.fit(np.zeros((0, 3)), np.zeros(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    data = [(i, (centres[i % 40] + rng.standard_normal(16) * 0.15).tolist(), i % 2) for i in range(300)]
    data += [(300, data[0][1], 0), (301, [0.0] * 16, 0), (302, None, 0), (303, data[1][1], None), (304, [float("nan")], 1)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in data[:301]}
    links = {i: sum(j != i and data[i][2] == data[j][2] and unit[i] @ unit[j] >= 0.93 for j in unit) for i in unit}
    found = {r.vec_id: r.n_links for r in vectors.near_vectors(frame).collect()}
    assert found == links | dict.fromkeys(range(301, 305), 0)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 20)] + [(40, i) for i in range(30, 50)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(10, 21), 10) | dict.fromkeys(range(30, 50), 30)


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    for result in (
        exact.exact_duplicates(empty), nearby.near_duplicates(empty), passages.drop_repeated_passages(empty),
        mixing.mix_documents(empty), sharding.kd_shards(sharding.document_metadata(empty), 4),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("size", [64, 1536])
def test_trees_split_vectors_of_any_width_and_keep_close_ones_together(spark, size):
    rng = np.random.default_rng(size)
    data = rng.standard_normal((900, size))
    data = np.concatenate([data, data[:300] + rng.standard_normal((300, size)) * 0.2])
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    points = frame.selectExpr("vec_id AS point", "0L AS root", "embedding AS vector", "1L AS count")
    leaves = vectors.forest_leaves(points).groupBy("leaf").count()
    assert leaves.agg({"count": "max"}).first()[0] <= vectors.LEAF
    found = {r.vec_id: r.component_id for r in vectors.near_vectors(frame).collect()}
    expected = {i: i - 900 if i >= 900 else i for i in range(len(data))}
    assert sum(found[i] == expected[i] for i in range(900, 1200)) >= 297
    assert all(found[i] in (i, expected[i]) for i in found)


def test_sources_that_begin_alike_are_told_apart(spark):
    names = ["https://example.org/a", "https://example.org/b", None, "", "https://example.org/c"]
    rows = [(i, "x" * 50, None, names[i % 5]) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = sharding.document_metadata(docs)
    assert {r.doc_id: r.origin for r in placed.collect()} == {i: float([1, 2, 0, 0, 3][i % 5]) for i in range(50)}
    shards = {r.doc_id: r.shard for r in sharding.kd_shards(placed, 5, ties=("doc_id",)).collect()}
    assert len({shards[i] for i in range(0, 50, 5)}) == 1 and shards[0] != shards[1] != shards[4]
