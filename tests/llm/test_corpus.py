"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedline.llm import chat_format, decontamination, exact_dedup, html_text, near_dedup, packing, quality, repeated_text, secrets, sharding
from feedline.llm.tables import ROW, file_rows

DOCS = "doc_id long, text string, lang string, digest string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(300, 1)
    rows = [
        (1, base), (2, base + " "), (3, base + " one more end"), (4, prose(300, 2)), (5, None), (6, ""), (7, " \n"),
        (8, "é" * 3000), (9, prose(40, 3) + " " + base[100:700]), (9, prose(40, 3) + " " + base[100:700]), (None, "short"),
    ]
    return spark.createDataFrame([(i, t, "en", "x") for i, t in rows], DOCS)


def numbered(df):
    return df.coalesce(1).withColumn(ROW, F.monotonically_increasing_id())


def test_equal_texts(docs):
    found = exact_dedup.equal_texts(numbered(docs), counters=2).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} >= {(1, 2, 2), (2, 2, 2), (5, 7, 3), (7, 7, 3), (9, 9, 2), (None, None, 1)}
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})


def test_near_copies_form_classes(docs):
    found = near_dedup.near_groups(numbered(docs)).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[4] == 4 and classes[5] == classes[6] == 5
    assert sum(r.kept for r in found if r.doc_id == 9) == 1


def test_rare_runs_lose_no_similar_pair(spark):
    base, rows, sets = prose(150, 9).split(), [], []
    for i in range(60):
        words, change = list(base), random.Random(i)
        for _ in range(change.randrange(8)):
            words[change.randrange(len(words))] = change.choice(WORDS)
        rows.append((i, " ".join(words[: 150 - i % 7])))
        sets.append({tuple(words[k : k + 5]) for k in range(146 - i % 7)})
    want = {(a, b) for a in range(60) for b in range(a + 1, 60) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    texts = near_dedup.run_sets(spark.createDataFrame(rows, f"{ROW} long, text string")).withColumn("component", F.col("node"))
    pairs = near_dedup.rare_run_pairs(texts.select("node", "component", "runs"), 0.8)
    found = near_dedup.similar(pairs, texts.select("node", "runs"), 0.8).collect()
    assert want and {tuple(r) for r in found} == want


def test_file_rows_keep_their_numbers_in_every_read(spark, tmp_path):
    spark.range(0, 3000, 1, 7).selectExpr("id % 2 AS doc_id", "CAST(id AS string) AS text").write.parquet(str(tmp_path / "docs"))
    reads = []
    for split_bytes in ("128m", "1k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        reads.append({r.text: r[ROW] for r in file_rows(spark.read.parquet(str(tmp_path / "docs")), "doc_id", "text").collect()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
    assert reads[0] == reads[1]
    assert len(set(reads[0].values())) == 3000


def test_memory_of_hashing_does_not_grow_with_the_batch():
    peaks = []
    for count in (1000, 8000):
        batch = pa.RecordBatch.from_pydict({"node": list(range(count)), "text": [prose(400, i) for i in range(count)]})
        tracemalloc.start()
        sizes = [len(runs) for some in near_dedup.hashed_runs(iter([batch])) for runs in some.column(1)]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert sizes == [396] * count
    assert peaks[1] < 1.5 * peaks[0]


def test_signatures_agree_as_often_as_the_weighted_similarity():
    texts = ["a b c d e f " * 60, "a b c d e f " * 40] + [" ".join(WORDS[:300]), " ".join(WORDS[40:330])]
    signed = near_dedup.signatures(*near_dedup.weighted(*near_dedup.shingles(texts)), 4)
    assert abs((signed[0] == signed[1]).mean() - 236 / 356) < 0.15
    assert abs((signed[2] == signed[3]).mean() - 256 / 326) < 0.15


@pytest.mark.parametrize("hot", [0, 1000])
def test_repeated_bytes_go(spark, docs, hot):
    header = prose(40, 7)[:280]  # in front of different texts, some of which share more
    more = [(100 + i, header + prose(60, 100 + i % 7)[: 60 + 40 * i] + prose(60, 200 + i), "en", "x") for i in range(12)]
    docs = docs.unionByName(spark.createDataFrame(more, DOCS))
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - 399):
            seen[t[i : i + 400]] = seen.get(t[i : i + 400], 0) + 1
    want = []
    for t in texts:
        gone = {j for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1 for j in range(i, i + 400)}
        want.append(bytes(b for i, b in enumerate(t) if i not in gone))
    assert sorted(bytes(r.kept) for r in repeated_text.remove_repeats(docs, hot).collect()) == sorted(want)


def test_benchmark_words_are_found_and_cut(spark, docs):
    item = " ".join(prose(300, 2).split()[50:70])
    bench = spark.createDataFrame([(7, item.upper()), (8, None), (9, "zzz"), (10, "")], "item_id long, text string")
    for block_chars in (1, 10**6):
        hits = {r.doc_id: r for r in decontamination.benchmark_hits(docs, bench, block_chars=block_chars).collect()}
        assert (hits[4].n_hit, hits[4].items) == (20, ["7"]) and hits[1].n_hit == 0 and hits[5].n_words == 0
    assert decontamination.benchmark_hits(docs, bench.limit(0)).filter("n_hit > 0").count() == 0


def test_pieces_rebuild_the_token_ids(docs):
    rows = packing.pack(docs, packing.default_tokenizer(), size=64, windows=2).collect()
    whole = Tokenizer.from_file(packing.default_tokenizer())
    pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == 4)
    assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*whole.encode(prose(300, 2)).ids, 0]
    used: dict[int, list] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_new_shards_only_take_rows(spark):
    rows = spark.range(5000).select("id", *(sharding.jump_shards(F.col("id"), n).alias(f"s{n}") for n in (1, 10, 200)))
    for r in rows.collect():
        assert r.s1.shard == 0 and 0 <= r.s10.shard < 10 and r.s10.grown in (r.s10.shard, 10) and r.s200.grown in (r.s200.shard, 200)
    slots = sharding.assign_shards(spark.range(1000).withColumn("slot", F.lit("x")), "id", 7).groupBy("shard").agg(F.count("*"), F.max("slot") + 1, F.countDistinct("slot"))
    assert all(a == b == c for _, a, b, c in slots.collect())


def test_layouts_and_markers_survive_formatting(spark):
    records = [
        '{"messages": [{"role": "user", "content": "a <|end|> <\\\\|x"}, {"role": "assistant", "content": "b<"}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": null}]}',
        '{"instruction": "i", "input": "n", "output": "o"}', '{"prompt": "p", "response": "r", "system": "s"}', '{"text": "none"}',
    ]
    df = spark.read.json(spark.createDataFrame([(r,) for r in records], "value string").rdd.map(lambda r: r.value))
    back = [r[0] for r in chat_format.format_chat(df).select(chat_format.parse_chat(F.col("formatted"))).collect()]
    assert [x and [tuple(t) for t in x] for x in back] == [
        [("user", "a <|end|> <\\|x"), ("assistant", "b<")], [("user", "q"), ("assistant", "")],
        [("user", "i\n\nn"), ("assistant", "o")], [("system", "s"), ("user", "p"), ("assistant", "r")], None,
    ]


def test_turns_without_any_text_or_role_are_kept(spark):
    turns = [(1, 0, "user", None), (2, 0, None, "a"), (2, 1, None, "b"), (3, 0, None, None), (4, 0, "user", "c")]  # made-up turns
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.formatted_conversations(df).collect()}
    for i, lines in {1: "user\n\n", 2: "\na\n\nb\n", 3: "\n\n", 4: "user\nc\n"}.items():
        assert found[i].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest() and found[i].loss_chars == 0
    messages = "messages array<struct<role:string,content:string,text:string>>"
    df = spark.createDataFrame([([(None, None, "x")],), ([("user", None, None)],), ([],), (None,)], messages)
    assert [r[0] for r in chat_format.format_chat(df).select("formatted").collect()] == [
        "<|role|><|text|>x<|end|>", "<|role|>user<|text|><|end|>", "", None,
    ]


def test_secrets_and_checksums(spark):
    body = "a1B2" * 7 + "zz"  # made-up credentials
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = chr(secrets.BASE62[digit]) + check
    text = f"é PassWord: hunter2x ghp_{body}{check} ghp_{body}000000 {'ab12' * 7} token=abc AKIA{'Z' * 16}"
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in secrets.scan_secrets(df).collect()}
    assert found == {1: [("assign", "PassWord: hunter2x"), ("checked", f"ghp_{body}{check}"), ("hex", "ab12" * 7), ("access", "AKIA" + "Z" * 16)], 2: []}


def test_article_without_its_surroundings(spark):
    page = "<header>h</header><div class='cookie notice'>c</div><article><h1>T &amp; t</h1><p>a\n b<p>c<br>d<section class=comments>x</section></article><script>'</p>'</script>"
    assert html_text.main_text(page, set()) == "T & t\na b\nc d"
    pages = [(i, "http://h/x", f"<div><p>same</p></div><section><p>text {i}</p></section>") for i in range(12)] + [(12, None, None)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {**{i: f"text {i}" for i in range(12)}, 12: ""}


def extracted(spark, pages: list[str]) -> list[str]:
    rows = [(i, "http://h/x", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_repeated_boxes_go_within_articles_and_text_beside_them_stays(spark):
    notice = "<div><p>Get our letter</p></div>"
    pages = [f"<article><h1>t{i}</h1><div><p>{prose(9, i)}</p></div>{notice}<div>{prose(9, -i - 1)}</div></article>" for i in range(12)]
    assert extracted(spark, pages) == [f"t{i}\n{prose(9, i)}\n{prose(9, -i - 1)}" for i in range(12)]
    cards = [f"<div class=story><p>{prose(30, i)}</p></div><article>card {i}</article>" for i in range(12)]
    assert all(prose(30, i) in text for i, text in enumerate(extracted(spark, cards)))


@pytest.mark.parametrize(("page", "text"), [
    ("<div class='content-with-sidebar'><article><h1>t</h1><p>a b c</p></article></div>", "t\na b c"),
    ("<div class='widget'><article><p>a b c</p></article></div><div class='ad'>x</div>", "a b c"),
    ("<article class='post no-comments'><div class='article-header'><h1>t</h1></div><p>a b c</p></article>", "t\na b c"),
    ("<article><p>a</p></article><div class='comments'><article>longer than a</article></div>", "a"),
    ("<h1>t</h1><p>a b c d e f</p><div class='related-posts'>x</div>", "t\na b c d e f"),
    ("<form id=f><h1>t</h1><p>a b c</p></form>", "t\na b c"),
])
def test_labels_never_discard_the_article(page, text):
    assert html_text.main_text(page, set()) == text


@pytest.mark.parametrize("page", ["<a" * 50_000, "<div>x" * 50_000, "<b>" * 50_000 + "</i>" * 50_000, "<!-- " * 50_000 + "<p"])
def test_malformed_pages_take_no_longer_than_others(page):
    start = time.process_time()
    html_text.main_text(page, set())
    assert time.process_time() - start < 10


@pytest.mark.parametrize("count", [2, 3, 9])
def test_few_pages_show_what_a_site_repeats(spark, count):
    pages = [f"<div><p>same</p></div><section><p>{prose(9, i)}</p></section>" for i in range(count)]
    assert extracted(spark, pages) == [prose(9, i) for i in range(count)]
    copies = [f"<section><p>{prose(9, 1)}</p></section><div>{i}</div>" for i in range(2)]
    assert extracted(spark, copies) == [f"{prose(9, 1)}\n{i}" for i in range(2)]


def test_held_out_quality(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    found = quality.document_quality(spark, tables_dir).filter("held_out").join(labels, "doc_id")
    right, total = found.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right / total > 0.95


def test_stages_keep_columns_and_take_effect(spark, small_tables_dir, tmp_path):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_tables_dir, "documents.parquet"))
    names = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, small_tables_dir).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == names and 0 < docs.count() <= before
    assert docs.agg(F.max("length")).first()[0] <= 1024


def test_stages_keep_columns_of_any_name(spark, docs, tmp_path):
    spark.createDataFrame([(i, i % 2) for i in range(1, 9)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(20, 4))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    odd = docs.withColumns({"quality_score": F.lit("q"), "__text": F.lit("t"), "__row": F.lit("r"), "a.b": F.lit("d")})
    for stage in (quality.keep_good, exact_dedup.drop_copies, near_dedup.drop_near_copies, decontamination.remove_benchmark):
        kept = stage(spark, odd, str(tmp_path))
        assert kept.columns == odd.columns and {tuple(r)[-4:] for r in kept.collect()} <= {("q", "t", "r", "d")}
        assert stage(spark, odd.limit(0), str(tmp_path)).count() == 0


def test_loss_text_and_exact_copies_by_hand(spark, docs):
    turns = [(1, 0, "user", "a<|end|>"), (1, 1, "assistant", "é <|x"), (1, 2, "assistant", ""), (1, 3, "assistant", "b")]  # made-up turns
    found = chat_format.formatted_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (found.loss_chars, found.loss_sha256) == (6, hashlib.sha256("é <|xb".encode()).hexdigest())
    rows = [(r[ROW], r.doc_id, r.text or "") for r in numbered(docs).collect()]
    groups: dict[str, list] = {}
    for row, doc, text in rows:
        groups.setdefault("".join(c for c in text if c not in " \t\n\x0b\x0c\r"), []).append((-len(text), doc is None, doc or 0, row))
    want = {row: (len(g), min(g)[3] == row, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for *_, row in g}
    assert {r[ROW]: (r.group_size, r.kept, r.text_sha256) for r in exact_dedup.equal_texts(numbered(docs)).collect()} == want
