"""Token alignment, source divergence and chat formatting against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from seriesqc.llm import alignment, chat, divergence
from seriesqc.llm.tokens import tokenizer_definition, tokenizer_path

ODD = [
    None, "", " ", "  ", " x", "x ", "a  b", " \tx y", "x\n", "x\n y\n", "\n\n  x \t\n y", "a\x1c b", "<|endoftext|> hi",
    "<0x41> <s></s>", "a▁b", "é́ ﬁ \x00 z", "　 x 　y", "日本語 テキスト 🎉", "it's 12 o'clock", "\\", "\\|", "</turn>", "<turn user>\n",
]
SCHEMA = "doc_id long, text string, lang string, source string, pairs string, block int, term string, count int"


@pytest.fixture(scope="module")
def rows():
    """Odd texts, long ones, nulls, repeated rows and columns with clashing names."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choices("abcdeéÅ", k=rnd.randint(1, 7))) for _ in range(120)]
    texts = ODD + [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 90))) for _ in range(60)]
    texts += ["word " * 4000, "ab" * 3000, texts[30], texts[30]]
    rows = [(i, t, rnd.choice(["en", "fr", None]), rnd.choice(["a", "b", "c", None]), "p", 1, "t", 2) for i, t in enumerate(texts)]
    return [*rows, rows[40], rows[40], (None,) * 8, (90, "1 2", "de", "a", "p", 1, "t", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def spans(sizes):
    at = 0
    for size in sizes:
        yield at, at + size
        at += size


def aligned(text, a_library, b_library):
    """Links and written groups of one text, from every pair of tokens."""
    if not text:
        return 0, 0, [], []
    a = a_library.encode(" " + text, add_special_tokens=False)
    b = b_library.encode(text)
    pieces = [b_library.id_to_piece(i) for i in b]
    data = [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(data) != b" " + text.encode():
        return 0, 0, [], []
    a_spans, b_spans = list(spans(map(len, a.tokens))), list(spans(map(len, data)))
    links = [(i, j) for i, (s, e) in zip(a.ids, a_spans) for j, (t, f) in zip(b, b_spans) if s < f and t < e]
    cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
    groups = []
    for start, end in zip([0, *cuts], cuts):
        inside = lambda ids, found: ",".join(str(i) for i, (s, e) in zip(ids, found) if start <= s and e <= end)
        groups.append(inside(a.ids, a_spans) + "|" + inside(b, b_spans))
    return len(a.ids), len(b), links, groups


def test_alignment_matches_all_token_pairs(docs, rows, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_path, b_path = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a_library, b_library = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a_library.encode_special_tokens = True
    short = [r for r in rows if len(r[1] or "") < 2000]
    found = {i: aligned(text, a_library, b_library) for i, text, *_ in short}
    frame = docs.where("text is null or length(text) < 2000")
    held = Counter()
    for i, *_ in short:
        held.update(set(found[i][2]))
    best = defaultdict(int)
    for (a, _), count in held.items():
        best[a] = max(best[a], count)
    expected = sorted(
        (i is not None, i or 0, n_a, n_b, len(groups), len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links), ";".join(groups))
        for i, (n_a, n_b, links, groups) in ((i, found[i]) for i, *_ in short)
    )
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 300)
    result = alignment.align_documents(frame, tokenizer_definition(a_path), alignment.read_model(b_path))
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert sorted((r.doc_id is not None, r.doc_id or 0, *(r[c] for c in columns[1:])) for r in result.collect()) == expected
    assert alignment.align_documents(docs.limit(0), tokenizer_definition(a_path), alignment.read_model(b_path)).isEmpty()


def test_long_texts_are_merged_in_stretches(monkeypatch):
    pair = alignment.TokenPair(tokenizer_definition(tokenizer_path("byte_bpe_50k.json")), alignment.read_model(tokenizer_path("piece_bpe_32k.model")))
    (a, n_a), (b, _) = pair.encode(["abcédefgh" * 900, "word " * 500, None, "x"])
    a_ends, b_ends = pair.a_sizes[a].cumsum(), pair.b_sizes[b].cumsum()
    starts = (n_a.cumsum() - n_a)[n_a > 0]
    found = [set(zip(*map(list, alignment.merge(a_ends, b_ends, starts)[:2])))]
    monkeypatch.setattr(alignment, "STRETCH", 1 << 30)
    found.append(set(zip(*map(list, alignment.merge(a_ends, b_ends, starts)[:2]))))
    assert found[0] == found[1] and len(found[0]) >= len(a)


def test_source_divergence_matches_brute_force(docs, rows, monkeypatch):
    least, top = 3, 10
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    expected = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        general = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in names if o != s]
            terms = [(t, own[s][t] - general[t]) for t in kept if counts[lang, s][t] and own[s][t] > general[t]]
            for part, items in (("pair", sorted(pairs, key=lambda x: (-x[1], x[0]))), ("term", sorted(terms, key=lambda x: (-x[1], x[0].encode()))[:top])):
                expected += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1)]
    for cells in (40, 1 << 21):
        monkeypatch.setattr(divergence, "SHARD_CELLS", cells)
        assert sorted(map(tuple, divergence.source_divergence(docs, least, top).collect())) == sorted(expected)
    assert divergence.source_divergence(docs.limit(0)).isEmpty()


def test_shares_stay_exact_for_very_large_counts(spark):
    from pyspark.sql import functions as F

    count, total, terms = 3 * 10**15, 10**17, 7
    row = spark.range(1).select(divergence.share(F.lit(count), F.lit(total), F.lit(terms)).alias("share")).first()
    assert row["share"] == 1 + 10**9 * (count + 5) // (total + 5 * terms)


def test_conversations_come_back_and_masks_cover_what_the_assistant_says(spark):
    from pyspark.sql import functions as F

    # Chat turns made up for the test: any odd text may be a role or be said by anyone.
    turns = [(1, i, "assistant" if i % 2 else ODD[-i % len(ODD)], text, "x") for i, text in enumerate(ODD * 2)]
    turns += [(2, None, None, None, "x"), (2, 0, "assistant", "same", "x"), (2, 0, "assistant", "same", "x"), (None, 0, "user", "hi", "x")]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, loss string").repartition(3)
    definition = tokenizer_definition(tokenizer_path("byte_bpe_50k.json"))
    formatted = chat.format_conversations(frame, definition)
    read = chat.learned_texts(formatted, definition).withColumn("turns", chat.read_turns(F.col("text")))
    said = defaultdict(list)
    for conversation, turn, role, text, _ in turns:
        said[conversation].append((turn is None, turn or 0, role or "", text or ""))
    expected = {c: [x[2:] for x in sorted(found)] for c, found in said.items()}
    rows = read.collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == expected
    assert {r.conv_id: r.learned for r in rows} == {c: "".join(t for role, t in x if role == "assistant") for c, x in expected.items()}
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    assert all(r.ids == library.encode(r.text, add_special_tokens=False).ids for r in rows)
    assert chat.format_conversations(frame.limit(0), definition).isEmpty()
