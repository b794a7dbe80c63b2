"""Benchmark passages in texts, against a plain search. All texts are made up for the tests."""

import random
import re

from tapline.llm.decontamination import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(text, items, width):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for name, item in items:
        item = WORD.findall(lower(item))
        size = min(width, len(item))
        for window in {tuple(item[i:i + size]) for i in range(len(item) - size + 1) if size}:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def table(spark, docs):
    return spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")


def items_table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_matches_plain_search(spark):
    draw = random.Random(5)
    letters = ["a", "B", "ç", "d1", "É"]
    items = [(i, " ".join(draw.choices(letters, k=draw.choice([0, 1, 2, 4, 6, 9])))) for i in range(12, 24)]
    items = [(i, text) for i, text in items if len(text.split()) > 2 or not text] + [(7, None), (12, items[0][1]), (8, "only--here")]
    docs = ["".join(draw.choice([" ", ", ", "\n"]) + w for w in draw.choices(letters + ["x", "only", "here"], k=draw.randrange(60)))
            for _ in range(60)] + [None, "", "...", "only"]
    for set_bytes in (1 << 20, 20):  # one broadcast set, and several
        found = find_leaks(table(spark, docs), items_table(spark, items), width=4, set_bytes=set_bytes).collect()
        assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
            i: plain(text, items, 4) for i, text in enumerate(docs)}


def test_removes_passages_or_documents(spark):
    item = "One two three four five six seven eight nine TEN."
    docs = table(spark, ["Größe: " + item.upper() + " ende", "one two three", None, "a " + item + " b " + item])
    docs = docs.selectExpr("text", "doc_id", "'kept' AS spans", "doc_id AS n_hit")
    tests = items_table(spark, [(1, item)])
    assert sorted(remove_leaks(docs, tests).collect(), key=lambda r: r.doc_id) == [
        ("Größe: . ende", 0, "kept", 0), ("one two three", 1, "kept", 1), (None, 2, "kept", 2), ("a . b .", 3, "kept", 3)]
    assert sorted(r.doc_id for r in remove_leaks(docs, tests, whole_documents=True).collect()) == [1, 2]


def test_no_documents_or_no_tests(spark):
    docs, tests = table(spark, ["a b"]), items_table(spark, [(1, "a b")])
    assert find_leaks(docs.limit(0), tests).collect() == []
    assert find_leaks(docs, tests.limit(0)).first().n_hit == 0
    assert find_leaks(docs, items_table(spark, [(1, None), (2, "..")])).first().n_hit == 0
    assert find_leaks(docs, items_table(spark, [(None, "a b")])).first()[3:5] == (2, [])


def test_very_long_text(spark):
    words = " ".join(f"w{i % 1000}" for i in range(300_000))
    found = find_leaks(table(spark, [words]), items_table(spark, [(3, " ".join(f"w{i}" for i in range(500)))])).first()
    assert (found.n_words, found.n_hit, len(found.spans)) == (300_000, 150_000, 300)


def test_benchmark_leaks_of_a_folder(spark, data_root):
    """The job over whole tables agrees with the plain search, digest of the item ids included."""
    from hashlib import sha256

    from tapline.llm.queries import benchmark_leaks

    folder = f"{data_root}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in benchmark_leaks(spark, folder).collect()}
    texts = {i: " " + " ".join(WORD.findall(lower(item))) + " " for i, item in items}
    for doc in docs:
        words = " " + " ".join(WORD.findall(lower(doc.text))) + " "
        near = [(i, item) for i, item in items
                if any(" " + " ".join(texts[i].split()[a:a + 10]) + " " in words for a in range(max(1, len(texts[i].split()) - 9)))]
        n_words, n_hit, names = plain(doc.text, near, 10)
        row = found.pop(doc.doc_id)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, n_hit, len(names), n_hit > 0)
        assert row.items_sha256 == sha256(",".join(names).encode()).hexdigest()
    assert not found
