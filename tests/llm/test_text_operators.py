"""Operators that look at words, against brute-force versions of each."""

import collections
import hashlib
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from starforge.llm import queries
from starforge.llm.decontamination import find_contamination
from starforge.llm.near_duplicates import near_duplicates
from starforge.llm.repetition import repetition_rules
from starforge.llm.token_counts import count_tokens
from starforge.llm.token_files import documents_by_id, tokenize_to_files, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, n_words string, text_crc32 string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented_texts(seed, count, vocabulary=60):
    """Made-up texts: random words, copies with a few words changed, odd cases."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(vocabulary)]
    texts = []
    for _ in range(count):
        if texts and pick.random() < 0.6:
            copy = pick.choice(texts[:8]).split(" ")
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(pick.choices(words, k=pick.randint(20, 120))))
    return [*texts, None, "", " \n\t ", "One", "one", "a b", "A  b\n", "x" * 70_000, "long " * 30_000, "\x00 \x1c ́ a"]


@pytest.fixture(scope="module")
def rows():
    texts = invented_texts(1, 120)
    rows = [(i, t, None, "clash", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (500, texts[3], "x", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def components(rows, size, percent):
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        parent[doc_id] = doc_id

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, size):
    got = near_duplicates(docs, size).collect()
    assert len(got) == len(rows)
    expected = components(rows, size, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected
    assert any(not kept for *_, kept in expected.values())


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("starforge.llm.near_duplicates.BLOCK_ROWS", 10)
    rows = [(i, t) for i, t in enumerate(invented_texts(5, 150, 30))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == components(rows, 4, 80)


def test_long_near_copies_leave_blocks_empty(spark, monkeypatch):
    monkeypatch.setattr("starforge.llm.near_duplicates.BLOCK_BYTES", 300)
    words = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(3)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [(0, 0, True), (1, 0, False), (2, 0, False)]


def test_near_duplicates_without_id(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (9, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id) == [(7, 7), (9, 7)]
    assert len(got) == 3


def contaminated(text, windows):
    words, hit, items = ITEM_WORD.findall(lower(text)), set(), set()
    for length in {len(w) for w in windows}:
        for k in range(len(words) - length + 1):
            found = windows.get(tuple(words[k : k + length]))
            if found:
                hit.update(range(k, k + length))
                items |= found
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("block_words", [2_000_000, 40])
def test_benchmark_passages(spark, docs, rows, block_words):
    texts = [t for _, t, *_ in rows[:6]]
    items = [(i, " ".join(t.split(" ")[3:19]).upper()) for i, t in enumerate(texts)]
    items += [(10, texts[0]), (11, "one"), (12, ""), (13, None), (None, texts[1]), (1, "a b"), (1, "a b")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = ITEM_WORD.findall(lower(text))
        for k in range(max(1, len(words) - 12) if words and item is not None else 0):
            windows[tuple(words[k : k + 13])].add(str(item))
    got = find_contamination(docs, benchmark, block_words=block_words).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == sorted((i, *contaminated(t, windows)) for i, t, *_ in rows)
    assert any(r.n_hit for r in got)


def test_repetition_figures(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = collections.Counter(triples)
        again = {k + j for k, t in enumerate(triples) if counts[t] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed))
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    got = repetition_rules(docs).collect()
    assert sorted(tuple(r[c] for c in columns) for r in got) == sorted(expected)


def test_repetition_verdict(spark):
    pick = random.Random(3)
    fresh = [" ".join(f"w{pick.randrange(10**6)}" for _ in range(12)) for _ in range(20)]
    rows = [(1, "\n".join(fresh)), (2, "\n".join([*fresh, *fresh[:6]])), (3, "\n".join([*fresh, fresh[0]]))]
    got = {r.doc_id: r for r in repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert got[2].repeated_line_share == pytest.approx(6 / 26, abs=0.02)


def test_token_counts_equal_the_library(spark, rows):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    texts = [t for _, t, *_ in rows]
    texts += ["a  b", "  a", "a \n b", "x<|endoftext|> y <|endoftext|>", "it's I'm  ok", "\x1c a\x1f b c", " ", "Hello, world! 12 3"]
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)]
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    assert sorted(map(tuple, got.collect())) == expected


def test_token_files_round_trip(spark, rows):
    path = queries.tokenizer_file("word_bpe_49k.json")
    texts = [t for _, t, *_ in rows] + ["It's<|endoftext|>  ΣAΣ ok", "é ́x y\x85z"]
    library = Tokenizer.from_file(path)
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        expected.append((i, start, len(ids), zlib.crc32(packed)))
        start += len(ids)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, tokenize_to_files(docs, path, 2).collect())) == expected


def test_token_files_give_single_documents(spark, scratch):
    path = queries.tokenizer_file("word_bpe_49k.json")
    docs = spark.createDataFrame([(4, "one two"), (4, "three"), (None, "four"), (8, None)], "doc_id long, text string").coalesce(1)
    files = write_token_files(docs, f"file://{scratch}/tokens", path, 2, file_tokens=3).collect()
    assert sum(f.documents for f in files) == 4 and len(files) > 1
    found = [ids.tolist() for f in files for ids in documents_by_id(f.path, [4])[4]]
    library = Tokenizer.from_file(path)
    assert found == [[*library.encode(t, add_special_tokens=False).ids, 2] for t in ("one two", "three")]


def test_item_digest(spark, sf_small):
    row = queries.find_benchmark_passages(spark, sf_small).where("n_items = 0").first()
    assert row.items_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    path = queries.tokenizer_file("word_bpe_49k.json")
    for result in (near_duplicates(none), find_contamination(none, items), repetition_rules(none), count_tokens(none, queries.tokenizer_file("byte_bpe_50k.json")), tokenize_to_files(none, path, 2)):
        assert result.collect() == []
    assert find_contamination(some, items).first().n_hit == 0
