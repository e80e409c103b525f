"""Document jobs against plain versions of the same rules. All texts here are made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostelry.llm.decontamination import align, find_leaks
from hostelry.llm.language import fit_language, identify
from hostelry.llm.line_dedup import deduplicate_lines
from hostelry.llm.packing import best_fit_plan, load_tokenizer, pack
from hostelry.llm.simhash import near_duplicates, posting_links
from hostelry.llm.toxicity import _sketched, fit_toxicity, score_toxicity, segments
from hostelry.llm.words import words_of

WORDS = "river stone lamp green table window music paper garden bridge silver winter motor candle letter".split()
DOCS = "doc_id long, text string, extra string"


def sentence(seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null ids and texts, empty, blank and very long texts, repeated rows and copies."""
    shared = "This line stands in many documents."
    rows = [(k, sentence(k) + f"\n {shared.upper()}\t\n" + sentence(k + 1000), "x") for k in range(1, 40)]
    rows += [(50, None, None), (51, "", "x"), (52, " \n\t", "x"), (None, shared, "x"), (None, None, None), (7, rows[6][1], "x"),
             (60, rows[0][1], "x"), (61, rows[0][1].replace("river", "brook", 1), "x"), (62, sentence(5, 60_000), "x"), (63, "é" * 9, "x"),
             (64, "É\n" + "é" * 10, "x"), (65, "é" * 10, "x")]
    return rows


def key(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})


def test_line_dedup_matches_a_dictionary(spark, odd_rows):
    got = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.extra) for r in deduplicate_lines(spark.createDataFrame(odd_rows, DOCS)).collect())
    holders: dict[str, set] = {}
    for doc_id, text, _ in odd_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    wanted = Counter()
    for doc_id, text, extra in odd_rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or key(x) not in holders or min(holders[key(x)]) == doc_id]
        wanted[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept), extra] += 1
    assert got == wanted


def test_near_duplicates_match_all_pairs(spark, odd_rows):
    rows = near_duplicates(spark.createDataFrame(odd_rows, DOCS)).collect()
    codes = {}
    for doc_id, text, _ in odd_rows:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        codes.setdefault(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)), []).append(doc_id)
    groups = [{c} for c in codes]
    for a in codes:
        near = [g for g in groups if any((a ^ b).bit_count() <= 3 for b in g)]
        groups = [g for g in groups if g not in near] + [set().union(*near)]
    smallest = {c: min((i for b in g for i in codes[b] if i is not None), default=None) for g in groups for c in g}
    wanted = Counter((i, f"{c:016x}", smallest[c]) for c, ids in codes.items() for i in ids)
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows) == wanted


def test_long_postings_connect_what_short_ones_do():
    random_codes = np.unique(np.random.default_rng(3).integers(0, 1 << 16, 7000, dtype=np.uint64))
    links = posting_links(random_codes, (4, 5, 6, 7))
    parent = {int(c): int(c) for c in random_codes}
    parent.update(links)
    for code in random_codes[:300].tolist():
        for bits in ((1,), (4, 9), (0, 3, 15)):
            other = code ^ sum(1 << b for b in bits)
            assert other not in parent or parent[other] == parent[code]


def test_token_ids_of_unusual_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, plain = load_tokenizer(path), Tokenizer.from_file(path)
    for text in ("", " " * 1_000_000 + "x", "ab" * 1000, "it's  I'LL <|endoftext|>\r\n\t\u0085 \u200b\ufeff漢字\x00 "):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_leaks_are_found_also_when_edited(spark):
    items = [(1, sentence(1, 40)), (2, sentence(2, 25)), (3, None), (4, "lamp"), (None, sentence(3))]
    edited = sentence(1, 40).split()
    edited[12], edited[25] = "other", "words"
    docs = [(10, f"{sentence(90, 200)} {' '.join(edited)} {sentence(91, 500)}", ""), (11, sentence(2, 25).upper().replace(" ", ", "), ""),
            (12, sentence(92, 400), ""), (13, None, ""), (None, sentence(1, 40), ""), (14, " ".join(sentence(2, 25).split()[:8]), "")]
    rows = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (round(r.score, 2), r.first_word, r.last_word) for r in rows} == {
        (10, 1): (0.9, 200, 239), (11, 2): (1.0, 0, 24)}


def test_alignment_scores_changes_and_gaps():
    item = np.arange(20, dtype=np.uint64)
    assert align(item, item) == (1.0, 20)
    assert align(item, np.delete(item, 10))[0] == pytest.approx((19 - 2) / 20)
    assert align(item, np.insert(item, 10, 99))[0] == pytest.approx((20 - 2) / 20)
    assert align(item, np.zeros(0, np.uint64)) == (0.0, 0)


def test_packing_is_whole_and_gapless(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack(spark.createDataFrame(odd_rows, DOCS), path).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    wanted = Counter()
    for doc_id, text, _ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 1024 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[start:first if piece == 0 else start + 1024]
            wanted[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == wanted
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert len(ends) <= -(-sum(r.length for r in rows) // 1024) + 2


def test_best_fit_prefers_the_smallest_gap():
    plan = best_fit_plan({7: 1, 6: 1, 3: 1, 4: 1}, 10)
    assert {(length, sequence, offset) for length, _, _, sequence, offset in plan} == {(7, 0, 0), (6, 1, 0), (4, 1, 6), (3, 0, 7)}


def test_segments_match_all_spans():
    for seed in range(40):
        scores = np.round(np.random.default_rng(seed).normal(-0.3, 1, 25), 2)
        found = segments(scores)
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(sums[b] - sums[a] for a in range(26) for b in range(a, 26))
        assert max([s for _, _, s in found], default=0) == pytest.approx(best)
        assert all(found[k][1] <= found[k + 1][0] for k in range(len(found) - 1))


def test_toxicity_learns_and_scores_odd_texts(spark):
    # made-up insults stand for the vocabulary of toxic texts
    labelled = [(f"{sentence(k)} {'grumblewort snarkface' if k % 4 == 0 else ''} {sentence(k + 500)}", int(k % 4 == 0)) for k in range(200)]
    model = fit_toxicity(spark.createDataFrame([*labelled, (None, 0), ("", None)], "text string, toxic int"))
    docs = [(1, sentence(900) + " snarkface " + sentence(901) + " grumblewort", ""), (2, sentence(902), ""), (3, None, ""), (4, "", ""),
            (5, sentence(903, 50_000), ""), (5, sentence(903, 50_000), "")]
    rows = score_toxicity(spark.createDataFrame(docs, DOCS).withColumn("score", F.lit("old")), model).collect()
    assert len(rows) == len(docs) and {r.doc_id for r in rows if r.score >= 0.3} == {1}
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].passages
    empty = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert [r.score < 0.3 for r in score_toxicity(spark.createDataFrame(docs[:1], DOCS), empty).collect()] == [True]


def test_language_is_learned(spark):
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "pf"], "cc": ["éa", "ou", "ré", "eux"]}

    def text(lang: str, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(40))

    known = spark.createDataFrame([(k, text(lang, k), lang) for k, lang in enumerate(list(parts) * 40)], "doc_id long, text string, lang string")
    model = fit_language(known)
    docs = [(k, text(lang, k + 5000), lang) for k, lang in enumerate(list(parts) * 20)] + [(90, None, "und"), (91, "12 !?", "und"), (92, "", "und")]
    rows = identify(spark.createDataFrame(docs, DOCS), model).collect()
    assert sum(r.lang_pred == r.extra for r in rows) >= 0.95 * len(docs)
    assert all(r.score == 0 for r in rows if r.extra == "und")
    assert fit_language(known.where("false")) is None


@pytest.mark.parametrize("job", [deduplicate_lines, near_duplicates,
                                 lambda d: pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], DOCS)).count() == 0


def test_only_copies_share_a_sketch():
    passage = sentence(1, 40)
    texts = [f"{passage} {sentence(k, 40)}" for k in range(100, 300)] + ["too short", "Too short!", "other", "", None] + [passage] * 2
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    codes = [code for part in _sketched(iter([batch])) for code in part.column("sketch").to_pylist()]
    assert len(set(codes[:200])) > 190
    assert codes[200] == codes[201] != codes[202] and codes[-1] == codes[-2]


def test_words_of_all_scripts():
    def split(text: str) -> list[str]:
        words = words_of(pa.array(["x", text]))
        data = ("x" + text.lower()).encode()
        return [data[a:b].decode() for a, b in zip(words.start[1:], words.end[1:], strict=True)]

    assert split("Été\u00a0«à la» “mode”… don’t—stop") == ["été", "à", "la", "mode", "don", "t", "stop"]
    assert split("河水abc很，冷。𠀀x") == ["河", "水", "abc", "很", "冷", "𠀀", "x"]
    assert split("ไทย") == ["ไ", "ท", "ย"] and split("plain words") == ["plain", "words"] and split("") == []


def test_leaks_in_other_scripts(spark):
    items = [(1, "哪一条河流经过这座城市的北边？"), (2, "which river runs north of the old city")]
    docs = [(1, f"前面的话。{items[0][1]}后面的话。", ""), (2, f"Before {items[1][1]} after".replace(" ", "\u00a0"), ""), (3, "今天天气很好，我们去公园。", "")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(1, 1, 1.0), (2, 2, 1.0)]
