"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, words


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    prose = [words(rng, 200) for _ in range(30)]
    passage = words(rng, 60)
    # The address is made up.
    texts = [*prose, prose[0], *ODD_TEXTS, f"{words(rng, 150)} {passage}", f"{words(rng, 150)} {passage} me@host.example"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        seen.append({r.doc_id: r.text for r in docs.collect()})
    good, distinct, unrepeated, masked = seen
    last = len(texts) - 1
    assert set(range(31)) | {last - 1, last} <= set(good) and 31 not in good
    assert set(good) - set(distinct) >= {30} and {*range(30), last - 1, last} <= set(distinct)
    assert passage in unrepeated[last - 1] and passage not in unrepeated[last]
    assert masked[last].endswith("<email>")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(masked)


def test_odd_documents_and_clashing_columns(spark, tmp_path):
    rng = random.Random(1)
    schema = "doc_id long, text string, lang string, n_words string, row string, size struct<n_words:int>"
    rows = [(None, words(rng, 90), None, "mine", "r", (1,)), (4, words(rng, 90), "en", "mine", "r", None), (4, words(rng, 90), "en", "mine", None, (2,)),
            (5, None, None, None, None, None), (6, "", "en", None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert sorted(map(tuple, docs.collect()), key=repr) == sorted(rows[:3], key=repr)
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
