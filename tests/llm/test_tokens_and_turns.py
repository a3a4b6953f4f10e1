"""Token alignment, SentencePiece ids and conversation repair against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedline.llm import alignment, byte_pairs, conversation_repair, packing, sentence_pieces
from feedline.llm.tables import ROW

#: Made-up texts with odd white space, markers, special strings and characters without a piece.
TEXTS = [
    "", None, " ", "\n", "  a  b ", "a▁b ▁ ▁", "\t x\ny \n \n", "é ﬁ Å　x", "</s> <|endoftext|>  x", "\x00b 😀😀", "ก" * 50, "12345678 1234",
    "xy" * 3000 + " ", "It's 'll don't. " * 20, "It's 'll don't. " * 20,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").coalesce(2).withColumn(ROW, F.col("doc_id"))


def test_pieces_equal_the_models_own(texts):
    model = sentence_pieces.default_model()
    own = sentence_pieces.piece_model(model).model
    rows = sentence_pieces.decoded(sentence_pieces.encoded(texts, model), model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == own.encode(r.text or "", add_bos=True, add_eos=True) and r.decoded == own.decode(ids)
    assert sentence_pieces.encoded(texts.limit(0), model).count() == 0


def test_ids_decode_in_any_order():
    pieces = sentence_pieces.piece_model(sentence_pieces.default_model())
    some = random.Random(3)
    ids = [[some.choice([1, 2, 3, 35, 195, 230, 28705, *range(259, 400)]) for _ in range(some.randrange(9))] for _ in range(400)]
    found = pieces.decode(sentence_pieces.packed(ids, "<u4")).to_pylist()
    assert found == pieces.model.decode(ids)


@pytest.mark.parametrize("special", [True, False])
def test_byte_pairs_equal_the_tokenizers_ids(special):
    pairs = byte_pairs.BytePairs(packing.default_tokenizer(), special)
    texts = [*TEXTS, " " * 2_000_000 + "x"]
    want = [e.ids for e in pairs.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [i.tolist() for i in pairs.encode(texts)] == want
    assert any(50256 in i for i in want) == special


def groups_by_hand(a: list[bytes], b: list[bytes]) -> list[tuple[range, range]]:
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a, b)]
    cuts = [(0, 0)] + [(ends[0].index(e) + 1, ends[1].index(e) + 1) for e in ends[0] if e in ends[1]]
    return [(range(i, k), range(j, m)) for (i, j), (k, m) in zip(cuts, cuts[1:], strict=False)]


def test_links_and_their_counts(texts):
    aligner = alignment.Aligner(packing.default_tokenizer(), sentence_pieces.default_model())
    want, linked, listed = {}, {}, {}
    for i, text in enumerate(TEXTS):
        a, b = aligner.a.encode([" " + (text or "")])[0].tolist(), aligner.b.model.encode(text or "")
        parts = [[aligner.a_bytes[t].as_py() for t in a], [aligner.b_bytes[t].as_py() for t in b]]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            a, b, parts = [], [], [[], []]
        groups = groups_by_hand(*parts)
        linked[i] = Counter((a[x], b[y]) for g, h in groups for x in g for y in h)
        listed[i] = ";".join(",".join(str(a[x]) for x in g) + "|" + ",".join(str(b[y]) for y in h) for g, h in groups)
        want[i] = (len(a), len(b), len(groups), sum(linked[i].values()))
    found = alignment.aligned(texts, packing.default_tokenizer(), sentence_pieces.default_model()).persist()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links) for r in found.collect()} == want
    assert {r.doc_id: r.groups for r in found.collect()} == listed
    count = Counter(pair for pairs in linked.values() for pair in pairs)
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    judged = {i: (sum(t for p, t in pairs.items() if count[p] == most[p[0]]), sum(t * count[p] for p, t in pairs.items())) for i, pairs in linked.items() if pairs}
    for frequent in (3, 1000):
        assert {r[ROW]: (r.n_best, r.count_sum) for r in alignment.scored(found, frequent).collect()} == judged


def audit_by_hand(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The cheapest audit, then the first to read, by trying cheaper ones first."""
    heap, done = [(0, "", 0, "")], {}
    while heap:
        cost, audit, at, end = heapq.heappop(heap)
        if (at, end) in done:
            continue
        done[at, end] = (cost, audit)
        follows = "a" if end == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, follows))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, end))
            if fault not in ("blank", "duplicate"):
                stays = cost + 3 * (fault == "truncated")
                heapq.heappush(heap, (stays + 3, audit + "R", at + 1, follows))
                if role == follows or role == "s" and end == "":
                    heapq.heappush(heap, (stays, audit + "K", at + 1, role))
    return min(done[len(turns), end] for end in ("", "a") if (len(turns), end) in done)


def test_audits_are_the_cheapest_and_first():
    some = random.Random(1)
    for number in range(3000):
        weights = some.choice([(3, 3, 1, 1), (5, 1, 0, 0), (1, 1, 1, 1), (0, 1, 3, 0)])
        faults = [None] * 6 + ["blank", "duplicate", "truncated", "truncated"]
        turns = [(some.choices("uas ", weights)[0], some.choice(faults)) for _ in range(some.choice([1, 2, 5, 12, 30]))]
        repair, edits = conversation_repair.Repair(), []
        for at, turn in enumerate(turns):
            repair.turn(*turn)
            if number % 2 and at % 3 == 2:
                edits += repair.settled()
        cost, rest = repair.end()
        assert (cost, "".join(e[2] for e in edits + rest)) == audit_by_hand(turns)


def test_equal_hashes_are_verified():
    one = two = conversation_repair.Edit(None, "", 0)
    for a, b in zip("KKDKI", "KIDKI", strict=True):
        one, two = conversation_repair.Edit(one, a, 0), conversation_repair.Edit(two, b, 0)
    for end in (one, two):
        while end.back:
            end.hash, end = 0, end.back[0]
    assert [e.depth for e in one.parting(two)] == [1, 1]


def test_repaired_conversations(spark):
    rows = [  # made-up turns
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 4, "user", "Hi."), (1, 5, "user", "Bye"),
        (2, None, None, None), (2, 3, "user", " "), (3, 7, "assistant", "Yes."), (None, None, "user", "No?"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    found = {r.conv_id: r for r in conversation_repair.repair_report(turns).collect()}
    sha = {text: hashlib.sha256(text.encode()).hexdigest() for text in ("", "system:Be brief.\nuser:Hi.\nassistant:Hello.", "user:\nassistant:Yes.", "user:No?\nassistant:")}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert {c: tuple(r[n] for n in columns) for c, r in found.items()} == {
        1: (1, 0, 1, 1, 1, 8, "KKKDD", sha["system:Be brief.\nuser:Hi.\nassistant:Hello."]),
        2: (0, 2, 0, 0, 1, 8, "DD", sha[""]),
        3: (0, 0, 0, 0, 0, 3, "IK", sha["user:\nassistant:Yes."]),
        None: (0, 0, 0, 0, 0, 3, "KI", sha["user:No?\nassistant:"]),
    }
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0
