"""What a task holds in memory while it counts words."""

import tracemalloc

import pyarrow as pa

from gridlens.llm.words import word_counts


def test_counting_words_takes_a_few_times_the_size_of_the_texts():
    texts = pa.array(["some words of a made-up text " * 400] * 100)
    size = sum(len(t) for t in texts.to_pylist())
    tracemalloc.start()
    found = word_counts(texts)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert found.tolist() == [2400] * 100
    assert most < 6 * size


def test_words_are_counted_in_each_text_alone():
    assert word_counts(pa.array(["", "a", " b  c\t", "\n", "d\x0be", "", "f"])).tolist() == [0, 1, 2, 0, 2, 0, 1]
    assert word_counts(pa.array([""])).tolist() == [0]
