"""Ranked search, hard negatives and token files against plain versions. All inputs here are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from hostelry.llm.hard_negatives import first_rows, hard_negatives, packed_products
from hostelry.llm.queries import benchmark_search, benchmark_search_sql
from hostelry.llm.ranked_search import FANOUT, search
from hostelry.llm.scratch import new_folder
from hostelry.llm.token_codec import BlockError, Model, decode_blocks, encode_blocks, new_id_parts, new_ids_at
from hostelry.llm.token_files import pack_segment, read_tokens, unpack_segment, write_tokens
from tests.compare import assert_same, rows_of_duck, rows_of_spark

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k):
    held = [(d, Counter(plain_terms(text))) for d, text in documents if d is not None]
    held = [(d, terms) for d, terms in held if terms]
    holders, total = Counter(t for _, terms in held for t in terms), sum(terms.total() for _, terms in held)
    found = []
    for item, text in items:
        scores = []
        for d, terms in held:
            length = 75 + 25 * terms.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 12 * length))
                        for t in plain_terms(text) if t in terms)
            scores += [(-score, d)] if score > 0 else []
        found += [(item, n + 1, d, -score) for n, (score, d) in enumerate(sorted(scores)[:k])]
    return found


def test_search_matches_scoring_everything(spark):
    draw = random.Random(3)
    words = [draw.choice(["É", "Ab", "x", "世", "q9"]) * draw.randint(1, 3) + str(n % 90) for n in range(300)]
    documents = [(n, draw.choice([" ", ", ", "-", "\n"]).join(draw.choices(words, k=draw.randint(1, 60)))) for n in range(FANOUT * 40)]
    documents += [(900 + n, documents[5][1]) for n in range(60)] + [(documents[5])] * 3  # ties and repeated rows
    documents += [(990, None), (991, ""), (992, "?!"), (None, documents[5][1]), (993, f"{words[0]} " * 100_000)]
    items = [(n, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for n in range(FANOUT * 5)] + [(100, None), (101, ""), (102, "nowhere"), (103, documents[5][1])]
    frame = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as score", "2 as size").repartition(3)
    wanted = spark.createDataFrame([*items, items[0], (None, "x")], "item_id long, text string")
    got = [tuple(r) for r in search(frame, wanted, 7).orderBy("item_id", "rank").collect()]
    assert got == plain_search(documents, items, 7)
    assert search(frame.where("false"), wanted).count() == 0 == search(frame, wanted.where("false")).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_search_matches_reference_sql(spark, data_root, folder):
    root, tables = os.path.join(data_root, folder), duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    assert_same(rows_of_spark(benchmark_search(spark, root)), rows_of_duck(tables, benchmark_search_sql()), "benchmark_search")


def test_packed_products_are_exact():
    draw = np.random.default_rng(4)
    for reach in (0, 3, 300, 40_000, 1 << 30, 1 << 45):
        left, right = (np.floor(draw.uniform(-reach, reach, (n, 9))) for n in (5, 11))
        exact = [[max(min(sum(int(a) * int(b) for a, b in zip(x, y, strict=True)), (1 << 63) - 1), -(1 << 63)) for y in right] for x in left]
        assert packed_products(left, right).tolist() == exact
    scores = np.array([[5, 7, 7, 7, 1]])
    assert first_rows(scores, np.array([[True, False, True, True, True]]), 1).tolist() == [[False, False, True, False, False]]


def test_hard_negatives_match_all_pairs(spark):
    draw = random.Random(6)
    rows = [(n, draw.randint(0, 3), [draw.gauss(0, 0.3) for _ in range(8)]) for n in range(240)]
    rows += [(300 + n, n % 2, rows[20][2]) for n in range(40)] + [rows[20], rows[20]]  # copies, and rows that repeat an id
    odd = [(400, None, rows[0][2]), (420, 1, None), (440, 1, [math.nan] * 8), (460, 1, [None, 1.0] * 4), (None, 1, rows[0][2]), (480, 1, [1.0, 2.0]), (500, 2, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label long, embedding array<double>").selectExpr("*", "0 as row", "1 as rank").repartition(5)
    whole = [(n, label, [math.floor(256 * x) for x in v]) for n, label, v in rows]
    expected = []
    for a, (anchor, label, v) in enumerate(whole):
        if anchor % 20:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), n, other) for b, (n, other, w) in enumerate(whole) if b != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:3]:
            near = [s for s in scored if s[2] != label and 40 * -minus <= 100 * -s[0] <= 80 * -minus][:4]
            expected += [(anchor, positive, k + 1, n, -minus, -s) for k, (s, n, _) in enumerate(near)]
    got = hard_negatives(frame, frame.vec_id % 20 == 0, 3, 4, (40, 80)).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected
    assert hard_negatives(frame.where("false"), frame.vec_id % 20 == 0).count() == 0


def test_blocks_of_ids_come_back():
    draw = np.random.default_rng(5)
    common = np.minimum(draw.pareto(1, (6, 4096)) * 40, 50_000)
    for ids in (common, common[:, :333], np.tile(common[:1, :40], (3, 60)), draw.integers(0, 1 << 24, (3, 700)), np.zeros((2, 1)), np.full((2, 4096), 7)):
        ids = ids.astype(np.uint32)
        packed = encode_blocks(ids, int(ids.max()) + 1)
        assert (decode_blocks(packed, int(ids.max()) + 1) == ids).all()
        assert (decode_blocks(packed[1:2], int(ids.max()) + 1) == ids[1]).all()  # any block alone
    packed = encode_blocks(common.astype(np.uint32), 50_001)
    assert sum(map(len, packed)) < 0.7 * 2 * common.size
    damaged = bytearray(packed[0])
    damaged[500] ^= 1
    with pytest.raises(BlockError):
        decode_blocks([bytes(damaged)], 50_001)
    doc_ids, lengths, ids = unpack_segment(pack_segment([None, 3, 9], [np.arange(4), np.arange(9000) % 77, np.zeros(1)]))
    assert doc_ids == [None, 3, 9] and lengths.tolist() == [4, 9000, 1] and ids[4:9004].tolist() == [n % 77 for n in range(9000)]


def test_blocks_learn_only_what_later_ids_need(monkeypatch):
    ends, learn = [], Model.learn
    monkeypatch.setattr(Model, "learn", lambda self, steps, start, end, *rest: ends.append(end) or learn(self, steps, start, end, *rest))
    for length in (4096, 700, 20):
        ids = np.random.default_rng(7).integers(0, 900, (3, length)).astype(np.uint32)
        ends.clear()
        assert (decode_blocks(encode_blocks(ids, 900), 900) == ids).all()
        assert max(ends, default=0) < length


def test_new_ids_fill_their_curve_without_gaps():
    ids = np.arange(70_000, dtype=np.uint64)
    begin, share = new_id_parts(ids)
    assert begin[0] == 0 and (begin[1:] == begin[:-1] + share[:-1]).all()
    for places in (begin, begin + share - np.uint64(1)):
        assert all((a == b).all() for a, b in zip(new_ids_at(places), (ids, begin, share), strict=True))


def test_token_files_hold_every_document_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(8)
    rows = [(n * 3, "".join(draw.choices(["the ", "é", "\n\n", "’s 42", " 世界", "<|endoftext|>"], k=draw.randint(0, 50)))) for n in range(300)]
    rows += [(1, None), (2, ""), rows[7], rows[7], (None, "no id"), (5, "long words " * 60_000)]
    folder = new_folder(spark, "token-test")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as ids").repartition(7), path, folder)
    read, tokenizer = read_tokens(spark, folder).orderBy("start").collect(), Tokenizer.from_file(path)
    texts = defaultdict(list)
    for doc_id, text in rows:
        texts[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    assert [r.doc_id for r in read] == sorted((d for d, _ in rows), key=lambda d: (d is not None, d))
    start = 0
    for r in read:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids in texts[r.doc_id] and (r.start, r.n_tokens) == (start, len(ids)) and zlib.crc32(r.ids)
        start += len(ids)
    empty = new_folder(spark, "token-test")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, empty)
    assert read_tokens(spark, empty).count() == 0
