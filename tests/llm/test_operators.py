"""The corpus operators as Spark jobs on small rows that hold nulls, repeats, long texts and clashing names."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstream.llm import bpe, exact_dedup, language_model, mixing, private_data, sharding, similarity, topk, warc

SPACE = re.compile(r"[\x20\x09-\x0D]+")
PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen".split()
LONG = " ".join(PROSE * 500)
# Invented texts: copies, white space variants, null, empty, signs and a special token.
TEXTS = [
    "a b", "a  b", "a\tb", None, "", " ", LONG, LONG + " end", "It's FINE, isn't it? 42!", "ÉTÉ naïve ß Σας 日本語", "<|endoftext|> x<|endoftext|>y",
    "a b", " ".join(PROSE * 3), " ".join([*PROSE * 3, "extra"]), "z",
]
SCHEMA = "doc_id long, text string, source string, score double, `row` int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a"][i % 3], 0.5, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups():
    found = defaultdict(list)
    for i, t in enumerate(TEXTS):
        found[SPACE.sub(" ", t or "")].append(i)
    return found


def test_exact_copies(docs, empty):
    got = {r.doc_id: r for r in exact_dedup.copy_report(docs).collect()}
    for text, ids in groups().items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (ids[0], len(ids), i == ids[0])
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.copy_report(empty).count() == 0
    kept = exact_dedup.deduplicate(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(ids[0] for ids in groups().values())


def test_encoding_equals_the_library_and_decodes(docs, empty):
    json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    library = Tokenizer.from_str(json)
    got = bpe.decode(bpe.encode(docs, json), json).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, json).count() == 0


def test_language_model_base_scores_and_empty_model(docs, empty):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in enumerate(TEXTS)}
    seen = Counter(w for i, t in tokens.items() if i % 2 == 0 for w in t)
    n, v = seen.total(), len(seen)
    got = {r.doc_id: r for r in language_model.score(docs, language_model.train(docs.where("doc_id % 2 = 0"))).collect()}
    for i, words in tokens.items():
        base = sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), n)
        assert got[i].score <= 0
    assert got[7].score > got[7].base_score
    untrained = language_model.score(docs, language_model.train(empty)).collect()
    assert all(r.n_known == 0 and r.score == r.base_score for r in untrained)


def test_language_model_spreads_a_frequent_word(spark):
    """A word with many successors lies in several tries, and the scores stay the same."""
    texts = [" ".join(f"the w{(i * 7 + j * j) % 300}" for j in range(40)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, parts = (language_model.train(docs, part_share=share, sample=1.0) for share in (1.0, 0.02))
    largest = [max(len(r.trie) for r in m.select("trie").collect()) for m in (whole, parts)]
    assert largest[1] < largest[0] / 2
    scores = [{r.doc_id: r for r in language_model.score(docs, m).collect()} for m in (whole, parts)]
    for i in range(60):
        one, other = (s[i] for s in scores)
        assert (one.n_tokens, one.n_known, one.base_score) == (other.n_tokens, other.n_known, pytest.approx(other.base_score))
        assert one.score == pytest.approx(other.score, rel=0.02)


def test_similar_texts(docs, empty):
    got = {r.doc_id: r for r in similarity.join_similar(docs).collect()}
    assert len(got) == len(TEXTS)
    # Repeating a text adds no new run of words, so text 12 has the same set as the long one.
    assert got[12].copy_of == 6 and [got[i].copy_of for i in (7, 13)] == [7, 13]
    assert all((got[i].class_id, got[i].links) == (6, 2) for i in (6, 7, 12, 13))
    assert got[11].copy_of == 0 and got[4].copy_of == 3 and got[14].links == 0
    assert similarity.join_similar(empty).count() == 0
    kept = {r.doc_id for r in similarity.one_of_each(docs).collect()}
    assert {0, 3, 6, 14} <= kept and not {1, 4, 7, 11, 12, 13} & kept


def test_shared_passages_do_not_chain_texts(spark, monkeypatch):
    """Made-up texts that share a passage meet at small ends only, and every link among them is found once."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{words('shared', 60)} {words(f'own{i // 2}x', 100)}" + " more" * (i % 2) for i in range(400)]
    classes = spark.createDataFrame(list(enumerate(texts)), "id long, text string").mapInArrow(
        similarity._classes, "id long, sign long, tokens binary"
    )
    ends = similarity._meetings(classes, small=20, part=1)
    assert max(r["count"] for r in ends.groupBy("path").count().collect()) <= 40
    # The join compares these ends, cut into parts of about 10.
    cut = ends.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy("path")) / 10).cast("int"))
    monkeypatch.setattr(similarity, "_meetings", lambda classes: cut)
    got = similarity.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == 400 and all((r.class_id, r.links) == (r.doc_id // 2 * 2, 1) for r in got)


def test_mix_meets_targets(spark, docs, empty):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
        F.when(F.col("id") % 5 < 3, "big").when(F.col("id") % 5 == 3, "small").alias("source"),
    )
    rows = mixing.mixed(many, 1.5, [3.0, 1.0, 2.0]).select("doc.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == 3000 and all(0 <= r.copies <= 2 for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 40 for s, t in target.items())
    assert mixing.mix(docs, 1.5, [1.0]).columns == docs.columns
    assert mixing.mix(empty, 1.5, [1.0]).count() == 0


def test_shards_hold_equal_bytes_and_gapless_places(docs, empty, tmp_path):
    rows = sharding.shard_documents(docs, 3, str(tmp_path / "map")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.size == len((TEXTS[r.doc_id] or "").encode()) + 1 for r in rows)
    assert sharding.shard_documents(empty, 3, str(tmp_path / "none")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    """Invented pages; one holds what looks like the start of a record."""
    html = ["<p>a</p>", "<p>ü</p>", "<p>a</p>", None, "", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(warc.resolve(pages), str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.follow_revisits(records).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        first = next(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert got[i].record_type == ("response" if first == i else "revisit")
        assert got[i].refers_to == (None if first == i else first)
        assert got[i].payload_bytes == len((h or "").encode())
        assert got[i].payload == ((h or "") if first == i else None)


def test_top_k_over_odd_vectors(spark):
    rows = [(i, [float(i % 7), 1.0, -0.5]) for i in range(40)] + [(100, None), (101, [1.0, None, 0.0]), (102, [math.nan, 1.0, 1.0])]
    got = topk.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 3).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:40]}
    for q in (0, 10, 20, 30):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:3]
        assert [(-r.score, r.vec_id) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] == scores
    assert {r.query_id for r in got} == {0, 10, 20, 30}


def test_top_k_over_repeated_ids(spark):
    """Copies of the query and of its neighbours take no place among the best."""
    rows = [(i, [float(i), 1.0]) for i in range(60)] + [(50, [50.0, 1.0])] * 8 + [(59, [59.0, 1.0])] * 30
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.search(table, F.col("vec_id") == 50, 5).collect()
    assert sorted((r["rank"], r.vec_id) for r in got) == [(1, 59), (2, 58), (3, 57), (4, 56), (5, 55)]


def test_surrogates_across_documents(spark):
    """Invented addresses: the same one stays the same, different ones stay different."""
    texts = [f"from 10.0.{i % 50}.1 to user{i % 50}@mail.example.com" for i in range(200)] + [None, "", "nothing 12"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in private_data.with_surrogates(docs, b"made up").collect()}
    new = {i: tuple(got[i].text.split()[1::2]) for i in range(200)}
    assert all(new[i] == new[i % 50] for i in range(200)) and len(set(new.values())) == 50
    assert not {x for pair in new.values() for x in pair} & {w for t in texts[:200] for w in t.split()}
    assert [got[i].text for i in (200, 201, 202)] == texts[200:]


def test_surrogates_of_crowded_formats(spark):
    """Invented numbers and one-letter addresses: more than a format's free draws would serve, all told apart."""
    rows = [(i, f"Tel. {200 + i // 100}-{i % 100:02}78 or {chr(97 + i % 26)}@{chr(97 + i // 26 % 26)}.example", i) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int").repartition(4)
    got = private_data.with_surrogates(docs, b"made up").collect()
    assert all(r["a.b"] == r.doc_id and r.replaced == 2 for r in got)
    numbers, mails = ({r.text.split()[i] for r in got} for i in (1, 3))
    assert len(numbers) == 20_000 and len(mails) == 26 * 26
