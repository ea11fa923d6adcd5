"""Words with NUL characters, the id -1, and given columns named like working columns."""

import math

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm import jaccard_join, pipeline_stages, secret_scan
from gridlens.llm.words import span_names


def test_words_that_differ_in_a_nul_have_different_names():
    words = [a + b"\0" * n for a in (b"", b"a", b"b", b"c", b"ab", b"1234567", b"12345678") for n in range(12)]
    ends = np.cumsum([len(w) for w in words])
    names = span_names(np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    assert len(set(names.tolist())) == len(set(words))


def test_components_with_a_nul_and_with_the_id_minus_one(spark):
    """Made-up texts: the last two differ in a NUL character."""
    docs = spark.createDataFrame([(-1, "one two three four five"), (7, "one two three four five"), (8, "a"), (9, "b\0"), (None, "x")], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {-1: (1, -1), 7: (1, -1), 8: (1, 8), 9: (1, 9), None: (1, None)}


def test_stages_keep_columns_named_like_working_columns(spark):
    rows = [(k, f"text number {k} " + "word " * k, "s", f"key {k}", k, k) for k in range(1, 9)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string, key string, turn int, _key int")
    kept = pipeline_stages.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows
    mixed = pipeline_stages.mix_to_targets(spark, kept, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)


def test_the_normal_tail_is_right_far_out(spark):
    row = spark.range(1).select(*[F.expr(secret_scan._normal_tail(f"({z}D)")).alias(str(i)) for i, z in enumerate(range(-9, 4))]).first()
    for z, found in zip(range(-9, 4), row):
        assert math.isclose(found, math.erfc(-z / math.sqrt(2)) / 2, rel_tol=0.01)
