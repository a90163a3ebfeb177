"""Word hashes on words made to collide under polynomial hashes."""

import numpy as np

from starforge.llm.repetition import repetition_rules
from starforge.llm.words import WHITE_SPACE, byte_table, find_words


def patterned_pair(size=1024):
    """Two different words of two letters, by the parity of the bits of each position."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(size))
    return word, word.translate(str.maketrans("ab", "ba"))


def hashes(text, **options):
    data = text.encode()
    return find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), byte_table(WHITE_SPACE, **options)).hashes


def test_patterned_words_differ():
    one, two = patterned_pair()
    a, b, c, d = hashes(f"{one} {two} {one} {one.upper()}")
    assert a == c == d != b
    assert len(set(hashes(f"{one} {one.upper()}", fold_case=False))) == 2


def test_patterned_lines_differ(spark):
    one, two = patterned_pair()
    docs = spark.createDataFrame([(1, f"{one}\n{two}"), (2, f"{one}\n{one}")], "doc_id long, text string")
    assert {r.doc_id: r.n_dup_lines for r in repetition_rules(docs).collect()} == {1: 0, 2: 1}
