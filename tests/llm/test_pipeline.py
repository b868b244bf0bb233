"""The corpus pipeline on documents made up for the test: every stage's decisions take effect in the next."""

from __future__ import annotations

import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from seriesqc.llm.tokens import tokenizer_path


def test_stages_drop_junk_and_copies_then_mix_and_encode(spark, tmp_path, monkeypatch):
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choices("aeioulmnrst", k=rnd.randint(2, 9))) for _ in range(600)]

    def sentence():
        return " ".join(rnd.choices(vocabulary, k=12)).capitalize() + "."

    good = {i: " ".join(sentence() for _ in range(12)) for i in range(120)}
    junk = {i: " ".join(rnd.choice(["!!!", "$$$ 99", "CLICK", "4711", "###"]) for _ in range(60)) for i in range(200, 320)}
    exact = {400: good[3].replace(" ", "  "), 401: good[4]}
    changed = good[5].split()
    changed[-1] = "changed"
    near = {402: " ".join(changed)}
    texts = good | junk | exact | near | {500: None, 501: ""}
    docs = [(i, text, None if i % 9 == 0 else "en", "abc"[i % 3], 7) for i, text in texts.items()]
    labels = [(i, int(i in good), 0) for i in [*good, *junk]]
    columns = "doc_id long, text string, lang string, source string, size int"
    spark.createDataFrame(docs, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    inputs = {}

    def watched(name, stage):
        def run(session, given, folder):
            inputs[name] = (given.columns, given.select("doc_id", "text").collect())
            return stage(session, given, folder)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert all(given == ["doc_id", "text", "lang", "source", "size"] for given, _ in inputs.values())
    ids = {name: Counter(r.doc_id for r in rows) for name, (_, rows) in inputs.items()}
    empty = {500, 501}
    assert set(ids["exact duplicates"]) - empty == {*good, *exact, *near}
    # Of equal texts the longest stays, then the smallest id.
    assert set(ids["near duplicates"]) - empty == {*good, *exact, *near} - {3, 401}
    distinct = set(ids["mixing"]) - empty
    assert distinct | {5, 402} == {*good, 400, 402} - {3} and len(distinct & {5, 402}) == 1
    mixed = ids["encoding"]
    assert set(mixed) <= set(ids["mixing"]) and max(mixed.values()) <= 2
    words = {i: len((texts[i] or "").split()) for i in texts}
    taken, given = (sum(words[i] * n for i, n in ids[name].items()) for name in ("encoding", "mixing"))
    assert abs(taken - 1.5 * given) <= 3 * max(words[i] for i in distinct)
    assert Counter(r.doc_id for r in encoded) == mixed
    library = Tokenizer.from_file(tokenizer_path())
    for row in encoded:
        ids_of_text = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids_of_text, library.decode(ids_of_text, skip_special_tokens=False))
