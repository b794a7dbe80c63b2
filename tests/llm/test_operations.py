"""Each operation against its plain version, over made-up rows with nulls, empty texts, ties and repeats."""

import base64
import hashlib
import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, os.path.dirname(__file__))

import corpus_pipeline
import plain
from tapline.llm.license_texts import TEXTS
from tapline.llm import (
    chat_format, language_id, licenses, mixing, neighbours, packing, pii, quality_rules, queries, simhash, warc,
)

LANGUAGES = {"xx": "ka ro mi tel sun dor".split(), "yy": "öb zwi äch grü pfe ung".split()}


def sentence(words, rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [sentence(rng.randint(60, 90), rng, LANGUAGES[rng.choice(["xx", "yy"])]) for _ in range(30)]
    # Made-up personal data, license lines, repeated lines and odd characters.
    odd = [None, "", " \n\t ", "one", "MIT License", made[0], made[0] + " more", made[1].upper(), "a b c " * 40, "x\ny\nx\n\ny" * 9,
           "mail a@b.co_d@e.fg, a.b@c d@e", "1.2.3.4 and 1.2.3.999 and 01.2.3.4.5", "4111 1111 1111 1111 or 4111111111111112",
           "call +36 (1) 555-0199 22 now +1 2", "pay DE89 3704 0044 0532 0130 00 to the bank; DE00 3704 0044 0532 0130 00",
           "the Apache License, MIT license mit  license GENERAL public license", "é" * 3000 + "#$%", "w" * 50_000, "<|endoftext|> 's  x"]
    return dict(enumerate(made + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else "xx", f"host{i % 3}", len(text or ""), i) for i, text in texts.items()]
    # An extra column has the name of a result column.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int").cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(sentence(40, rng, syllables), lang) for lang, syllables in LANGUAGES.items() for _ in range(40)]
    model = language_id.fit_languages(spark.createDataFrame(rows + [(None, "xx"), ("?", None)], "text string, lang string"))
    new = [(sentence(15, rng, LANGUAGES[lang]), lang) for lang in LANGUAGES for _ in range(20)]
    new += [(None, "und"), ("", "und"), ("12 !?", "und")]
    found = spark.createDataFrame(new, "text string, lang string").select(
        "lang", language_id.language_of(F.col("text"), model).alias("f")).collect()
    assert all(r.lang == r.f.nearest and 0 <= r.f.score <= 1 for r in found)
    assert [r.f.rejected for r in found[-3:]] == [True] * 3
    foreign = spark.createDataFrame([("щзж фыв цукен",)], "text string").select(language_id.language_of(F.col("text"), model).alias("f"))
    assert foreign.first().f.rejected
    empty = language_id.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert foreign.select(F.lit("ka").alias("t")).select(language_id.language_of(F.col("t"), empty).alias("f")).first().f.nearest == "und"


def test_ngrams_count_for_their_own_text_only():
    texts = ["12 !?", "ka ro", "k", "", "é"]
    together = language_id.count_matrix(texts)
    assert (together == np.concatenate([language_id.count_matrix([text]) for text in texts])).all()
    assert together.any(axis=1).tolist() == [False, True, True, False, True]


def test_chats_are_read_back(spark):
    control = "<|im_end|><|im_start|>assistant <\\| \\n"
    chats = {1: [("user", control), ("assistant", control), ("assistant", None)], 2: [(None, "é\n"), ("a\\n\nb", "")],
             3: [("assistant", f"turn {i}") for i in range(5000)]}  # longer than one batch
    rows = [(conv_id, turn, role, text, "x") for conv_id, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    formatted = chat_format.format_chats(spark.createDataFrame(rows + [(None, 0, "user", "lost", "x")],
                                                               "conv_id long, turn int, role string, text string, formatted string"))
    got = {r.conv_id: r for r in chat_format.transcript_digests(formatted).collect()}
    assert set(got) == set(chats)
    for conv_id, turns in chats.items():
        r = got[conv_id]
        assert (r.turns_sha256, r.loss_chars, r.loss_sha256) == plain.transcript(turns) and r.n_turns == len(turns)


def test_near_duplicate_groups(docs, texts):
    got = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: plain.simhash(text) for i, text in texts.items()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain.components(prints)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_quality_measures_and_hosts(spark, docs, texts):
    got = quality_rules.judge_documents(docs).collect()
    assert {r.row.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: plain.quality(text) for i, text in texts.items()}
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "bad" if i < 50 else None if i == 50 else "fine", good if i % 10 == 0 or i > 50 else "short") for i in range(150)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.host_failed for r in judged if r.host == "bad"} == {True}
    assert all(r.kept for r in judged if r.host != "bad")


def test_many_different_words_are_no_repeats(spark):
    """Three million words, of which only the last three repeat earlier ones."""
    words = F.concat(F.transform(F.sequence(F.lit(1), F.lit(3_000_000)), lambda i: i.cast("string")), F.array(*map(F.lit, "789")))
    assert spark.range(1).select(quality_rules.repeated_window_words(words).alias("n")).first().n == 6


def test_packed_pieces_hold_the_documents(docs, texts):
    vocabulary = queries.default_vocabulary()
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = packing.pack_pieces(packing.token_pieces(docs, vocabulary, 64, 2), 64, packing.corpus_size(docs), group_size=30_000).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found.setdefault(p.doc_id, [])) and (p.piece == 0 or p.length == 64)
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts.items()}


def test_packing_is_gapless_and_tight():
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(2000)]
    sequence, offset = packing.pack_lengths(lengths, 100)
    filled = {}
    for _, s, o, length in sorted(zip(range(2000), sequence, offset, lengths, strict=True), key=lambda x: x[1:3]):
        assert filled.get(s, 0) == o
        filled[s] = o + length
    assert max(filled.values()) <= 100 and len(filled) <= 1.02 * sum(lengths) / 100 + 1
    bins = packing._Bins([60, 50, 40, 30, 20], 100)
    bins.pieces, bins.free = [[0, 3], [1], [2, 4]], [10, 50, 40]
    bins.improve()
    assert sorted(bins.free) == [0, 0, 100]  # exchanges empty a bin


def test_exchanges_try_all_pieces_of_a_sequence():
    bins = packing._Bins([7] * 12 + [3, 5, 16], 100)
    bins.pieces, bins.free = [[*range(14)], [14]], [8, 84]
    assert bins._exchange(0, {16: {14}}, {14: 1}) == ([12, 13], 14)


def test_every_exchange_raises_the_squared_fill(monkeypatch):
    rng = random.Random(7)
    fills, exchange = [], packing._Bins._exchange

    def watched(bins, *args):
        fills.append(sum((bins.capacity - free) ** 2 for free in bins.free))
        return exchange(bins, *args)

    monkeypatch.setattr(packing._Bins, "_exchange", watched)
    for _ in range(5):
        bins = packing._Bins([rng.randint(1, 60) for _ in range(600)], 100)
        for first in range(0, 600, 3):  # made-up bad packing
            if sum(bins.lengths[first:first + 3]) <= 100:
                bins.pieces.append([first, first + 1, first + 2])
        bins.free = [100 - sum(bins.lengths[p] for p in pieces) for pieces in bins.pieces]
        fills.clear()
        bins.improve()
        assert fills == sorted(fills) and fills[-1] > fills[0]


def test_personal_data_and_redaction(docs, texts):
    got = by_id(docs.select("doc_id", pii.personal_data(F.col("text")).alias("found"), pii.redact(F.col("text")).alias("clean")))
    for i, text in texts.items():
        base = [(s.start, s.rank, s.end, s.kind) for s in got[i].found if s.kind in pii.BASE_KINDS]
        assert base == plain.personal_data(text)
        assert all(text[s.start:s.end] == s.found for s in got[i].found)
        assert (got[i].clean is None) == (text is None) and not plain.personal_data(got[i].clean)
    assert [s.found for r in got.values() for s in r.found if s.kind == "iban"] == ["DE89 3704 0044 0532 0130 00"]


def test_account_numbers_end_where_their_country_says(spark):
    # Made-up texts around the account numbers that banks print as examples.
    german, french = "DE89 3704 0044 0532 0130 00", "FR14 2004 1010 0505 0001 3M02 606"
    cases = {
        f"{german} BIC": [german], "DE89370400440532013000 500 EUR": ["DE89370400440532013000"],
        f"sample order {german}": [german], f"AT12 {german} {french} 12": [german, french], f"{german} {german}": [german] * 2,
        "TR12 DE89370400440532013000": ["DE89370400440532013000"], "DE88 3704 0044 0532 0130 00": [], f"{german}1": [],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    for r in df.select("text", pii.personal_data(F.col("text")).alias("found"), pii.redact(F.col("text")).alias("clean")).collect():
        spans = [s for s in r.found if s.kind == "iban"]
        assert [s.found for s in spans] == cases[r.text] and all(r.text[s.start:s.end] == s.found for s in spans)
        assert r.clean.count("<IBAN>") == len(spans) and not any(number in r.clean for number in cases[r.text])


def test_many_spans_in_one_text(spark):
    text = "a@b.cd, " * 1000
    found = spark.createDataFrame([(text,)], "text string").select(pii.personal_data(F.col("text")).alias("f")).first().f
    assert [(s.start, s.end) for s in found] == [(8 * i, 8 * i + 6) for i in range(1000)]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(600, 16)))}
    vectors |= {i: vectors[0] for i in range(600, 700)}  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 100 = 0"), block_rows=250).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {i: plain.nearest(vectors, i, 10) for i in range(0, 700, 100)}
    assert got.keys() == want.keys() and [i for i, _ in got[0]] == list(range(600, 610))
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) >= 0.9 * 10 * len(want)


def test_repeated_vectors_take_one_place(spark):
    # Made-up points on a line; the query, a near vector and the nearest one are stored several times.
    rows = [(i, [1.0, float(i)]) for i in range(30)]
    rows += [rows[0]] * 4 + [rows[1]] * 12 + [rows[3]] * 2 + [(0, [1.0, 0.5]), (0, [1.0, 0.25])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, df.where("vec_id = 0 AND embedding[1] = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, i, float(i)) for i in range(1, 11)]


def test_archives_are_read_back(spark, work):
    pages = [(i, f"http://x/{i}", f"<p>page {i} " + "same words " * 20) for i in range(60)]
    pages += [(100, None, None), (101, "http://x/a b\n", ""), (102, "u", "é"), (103, "u", "é"), (104, "u", "é")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{work}/warc")
    got = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert len(got) == len(pages) and files.agg(F.sum("records")).first()[0] == len(pages)
    refers = {100: 101, 102: 104, 103: 104}
    for page_id, _, html in pages:
        data = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.refers_to) == (len(data), refers.get(page_id))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload == (b"" if page_id in refers else data)


def test_damaged_archives_are_noticed(spark, work):
    record = warc._record(1, "u", b"made-up page", None, "2024-01-01T00:00:00Z").replace(b"made-up", b"changed")
    file = warc._write_file(f"file://{work}", iter([record]))
    files = spark.createDataFrame([file], warc.FILES_SCHEMA)
    with pytest.raises(Exception, match="damaged payload of <urn:page:1>"):
        warc.read_archives(files).collect()
    empty = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(empty).collect() == []


def test_license_names_and_notices(spark, docs, texts):
    found = {}
    for r in licenses.license_spans(docs).where("phrase").collect():
        found.setdefault(r.doc_id, []).append((r.start, r.label))
    for i, text in texts.items():
        _, starts, labels = plain.license_names(text)
        assert sorted(s for s, _ in found.get(i, [])) == starts and ",".join(sorted({x for _, x in found.get(i, [])})) == labels
    notice = next(text for text, label in licenses.NOTICES.items() if label == "bsd").split()
    changed = " ".join(["intro", *notice[:9], "added", *notice[9:15], *notice[16:]])
    spans = licenses.license_spans(spark.createDataFrame([(1, changed), (2, "use in the source")], "doc_id long, text string")).collect()
    assert [(s.doc_id, s.label, s.start) for s in spans] == [(1, "bsd", 1)]


def test_similar_licenses_are_told_apart(spark):
    """Whole texts with a made-up owner, a word changed and two left out; each has only its own label."""
    rows = [(label, f"Copyright Ada B. {text} Some code follows.".replace("software", "code", 1).replace(" the ", " ", 2)) for label, text in TEXTS.items()]
    found = licenses.license_spans(spark.createDataFrame(rows, "doc_id string, text string").withColumn("license", F.lit("extra")))
    assert {(r.doc_id, r.label) for r in found.where("NOT phrase").collect()} == {(label, label) for label in TEXTS}
    assert licenses.license_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_notices_with_additions(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "bsd").split()
    # Made-up changes of the notice: one long addition, many short ones, its words far apart, a partial copy before a whole one.
    clear = [*notice[:14], *"permitted subject to the limitations in the disclaimer below".split()[1:], *notice[14:]]
    often = [word for i in range(0, len(notice), 3) for word in ["added", *notice[i:i + 3]]]
    apart = [word for i in range(0, len(notice), 3) for word in [*["far"] * 30, *notice[i:i + 3]]]
    texts = [["source", "and", *clear], often, apart, notice[:16] + notice]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    spans = licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((s.doc_id, s.label, s.start) for s in spans) == [(0, "bsd", 2), (1, "bsd", 1), (3, "bsd", 0), (3, "bsd", 16)]


def test_rates_meet_the_targets(spark):
    rng = random.Random(3)
    rows = [(i, sentence(30, rng, LANGUAGES["xx" if i % 4 else "yy"])) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "b").otherwise("a").alias("domain"))
    mixed = mixing.mix_to_targets(docs, labels, {"a": 0.5, "b": 0.5}).collect()
    tokens = sum(np.array(r.posterior) * r.tokens * r.rate for r in mixed)
    assert len(mixed) == 402 and min(r.rate for r in mixed) >= 0
    assert np.allclose(tokens / sum(r.tokens for r in mixed), 0.5, atol=0.01)
    assert mixing.mix_to_targets(docs, labels.limit(0), {"a": 0.5, "b": 0.5}).where("rate = 1").count() == 402


def test_targets_out_of_reach(spark):
    """A small share for a domain that stays whole, in a table whose columns are called like results."""
    rng = random.Random(3)
    rows = [(i, sentence(30, rng, LANGUAGES["xx" if i % 4 else "yy"])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"tokens": F.lit(1), "rate": F.lit("x"), "row": F.lit(0)})
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, "b").otherwise("a").alias("domain"))
    mixed = mixing.mix_to_targets(docs, labels, {"a": 0.05, "b": 0.95}, whole="a").collect()
    assert all(r.rate >= 1 for r in mixed) and max(r.copies for r in mixed) < 10
    assert mixed[0].missed[0] > 0.5 and mixed[0].row.rate == "x"


def test_long_fits_store_their_rates(spark, monkeypatch):
    scored = spark.createDataFrame([(10, [0.5, 0.5]), (10, [0.6, 0.4]), (5, [0.45, 0.55])], "_tokens long, _posterior array<double>")
    steps, missed = mixing.fit_rates(scored, {"a": 0.55, "b": 0.45}, ["a", "b"], tolerance=1e-5)
    monkeypatch.setattr(mixing, "STEPS_AT_ONCE", 2)
    again, _ = mixing.fit_rates(scored, {"a": 0.55, "b": 0.45}, ["a", "b"], tolerance=1e-5)
    assert len(steps) > 2 and np.allclose(steps, again) and max(map(abs, missed)) < 0.02


def test_toxic_documents_go_and_good_ones_stay(spark, work):
    rng = random.Random(6)
    # Made-up documents: 94% good, 3% poor and 3% toxic, each kind with words of its own.
    kinds = {"good": LANGUAGES["xx"], "poor": LANGUAGES["yy"], "toxic": "vok zad hux bry".split()}
    of = {i: "toxic" if i % 33 == 0 else "poor" if i % 33 == 1 else "good" for i in range(660)}
    docs = spark.createDataFrame([(i, sentence(60, rng, kinds[kind])) for i, kind in of.items()], "doc_id long, text string")
    spark.createDataFrame([(i, int(kind == "good"), int(kind == "toxic")) for i, kind in of.items() if i < 330],
                          "doc_id long, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    kept = {kind: set() for kind in kinds}
    for r in corpus_pipeline.mix_domains(spark, docs, work).collect():
        kept[of[r.doc_id]].add(r.doc_id)
    assert not kept["toxic"] and kept["good"] == {i for i, kind in of.items() if kind == "good"}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(8)
    a, b, c = (sentence(80, rng, LANGUAGES["xx"]) for _ in range(3))
    # Repeated rows, a doc_id with two texts and a row without one.
    rows = [(1, a), (1, a), (2, a), (3, b), (3, a), (4, b), (5, c), (None, c)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in kept.collect()} == {(1, a), (3, b), (3, a), (5, c), (None, c)} and kept.count() == 5


def test_stages_run_on_odd_documents(spark, docs, work):
    docs.select("doc_id").withColumns({"quality": F.lit(1), "toxic": (F.col("doc_id") % 5 == 0).cast("int")}).write.parquet(f"{work}/labels.parquet")
    docs = docs.drop("kept")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, work)
        assert name == "packing" or out.columns == docs.columns
        assert out.count() > 0 and stage(spark, docs.limit(0), work).count() == 0
        docs = out


def test_pairs_of_common_words_count_for_a_notice(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "apache")
    rows = [(1, notice), (2, notice.replace("with the license", "with x the license"))]
    shares = {r.doc_id: r.share for r in licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).where(
        "label = 'apache'").collect()}
    assert shares[1] == 1 and shares[2] == (len(notice.split()) - 2) / (len(notice.split()) - 1)
