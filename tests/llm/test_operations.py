"""Operations on training data against brute force, round trips and held-out rows.

All texts are made up for these tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbase.llm import (
    bpe, components, language_id, permutation_index, pseudonyms, repeated_passages,
    shingle_join, source_mix, token_blocks, toxicity, vector_links,
)

ODD = [None, "", " ", "a", "  two  blanks ", "Tab\tand\nline", "<|endoftext|> x", "éÉ ΑΣ 日本 🎉",
       "x" * 3000, "don't I'LL 12 ½", "a\x1cb \x85 c"]


def words(rng, n, stock=400):
    return " ".join(f"w{rng.randrange(stock)}" for _ in range(n))


def frame(spark, texts, **extra):
    """Documents with the odd extra column that tables may bring along."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, SIZES string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), bpe.ForcedBoundaryBpe(open(path, encoding="utf-8").read())
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("abé' \n\t\x1cΣ1½<|>日'sS") for _ in range(30)) for _ in range(500)]
    for text, packed in zip(texts, own.encode_batch(texts)):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_simple_words_are_split_without_the_pattern():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = bpe.ForcedBoundaryBpe(open(path, encoding="utf-8").read())
    texts = ["Ein Wörterbuch (1999), 3½km; naïve--x", " début a1b2 \u02b0x \u00b7 \x7f", "\u00a0a b\u0085c"]
    ids = [own.library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(packed, "<u4").tolist() for packed in own.encode_batch(texts)] == ids
    simple, others, sizes, lengths = own.simple_pieces(["ab12,", "don't", "", "é½"], " ")
    assert (simple, others) == (["ab12,", "é½"], ["don't", ""])
    assert sizes.tolist() == [6, 5] and lengths.tolist() == [3, 2, 1, 3, 2]


def test_a_full_memo_keeps_the_words_in_use(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        encoder = bpe.ForcedBoundaryBpe(f.read())
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 3)
    first, again = encoder.encode_batch(["a the cat sat on mats"]), []
    encode_pieces = encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda text, sizes: again.append(text) or encode_pieces(text, sizes))
    assert encoder.encode_batch(["a the cat sat on mats"]) == first
    encoder.encode_batch(["a cat sat here"])
    assert again == [b" here"] and " here"[1:] in encoder.spaced_words and "mats" not in encoder.spaced_words


def test_encode_and_decode_columns(spark):
    rows = bpe.decode(bpe.encode(frame(spark, ODD))).collect()
    assert [r["SIZES"] for r in rows] == ["kept"] * len(ODD)
    assert rows[0]["ids"] == b"" and rows[0]["decoded"] == ""
    assert bpe.encode(frame(spark, ODD).limit(0)).collect() == []


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_blocks.pack(ids, bits)
    assert (token_blocks.unpack(packed, bits, 0, 1000) == ids).all()
    assert (token_blocks.unpack(packed, bits, 130, 777) == ids[130:777]).all()


def test_token_blocks_round_trip(spark, tmp_path):
    token_blocks.write_token_blocks(frame(spark, ODD).repartition(3), str(tmp_path / "tokens"))
    rows = token_blocks.read_token_documents(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


def test_targets_share_the_excess():
    # Weights 5, 2, 1: the first source is full at twice its size, the others share the rest.
    assert source_mix.targets([("a", 10), ("b", 100), (None, 100)], (5, 2, 1), 1.5, 2) == [
        20, pytest.approx(196.6667, abs=1e-3), pytest.approx(98.3333, abs=1e-3)]


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    docs = frame(spark, ODD + [words(rng, rng.randrange(1, 900)) for _ in range(120)])
    laid, wanted = source_mix.lay_out(source_mix.measured(docs))
    taken = source_mix.taken_words(laid, wanted).groupBy("doc_id", "source", "size", "target").agg(
        F.sum("words").alias("taken")).collect()
    assert len(taken) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in taken)
    for source in {r["source"] for r in taken}:
        own = [r for r in taken if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_mix_takes_tiny_sources_whole(spark):
    rng = random.Random(8)
    rows = [(0, words(rng, 50), "b")] + [(i, words(rng, 4000), "a") for i in range(1, 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r["doc_id"] for r in source_mix.mixed_documents(docs).collect()].count(0) == 2
    laid, wanted = source_mix.lay_out(source_mix.measured(docs))
    taken = source_mix.taken_words(laid, wanted).groupBy("source").agg(F.sum("words")).collect()
    assert dict(map(tuple, taken)) == {"a": 89975, "b": 100}


def test_pseudonyms_keep_format_and_come_back():
    key = b"test"
    text = ("card 4111 1111 1111 1111, not 4111111111111112, mail jo.doe7@mail.example, ip 10.0.0.255, "
            "born 1990-02-28 or 31.12.1999, phone +1 (017) 555-7713, iban GB82 WEST 1234 5698 7654 32")
    new = pseudonyms.pseudonymise(text, key)
    assert pseudonyms.pseudonymise(new, key, back=True) == text
    assert "4111 1111 1111 1111" not in new and "jo.doe7" not in new and "4111111111111112" in new
    card = re.search(r"card ([\d ]+),", new)[1].replace(" ", "")
    assert pseudonyms.luhn_sum(card) % 10 == 0
    assert pseudonyms.pseudonymise("nothing here, version 2.0", key) == "nothing here, version 2.0"
    assert pseudonyms.pseudonymise(None, key) is None


@pytest.mark.parametrize("values", [
    # Made up for this test.
    ["+1 (826) 555-4081", "190.137.223.204"],
    ["+1 (826) 555-4081", "37.92.178.161"],
    ["+1 (826) 555-4081", "+1 (843) 555-7672", "1990-02-28"],
    ["+49 30 1234 5678", "190.137.223.204"],
    ["+49 30 1234 567", "31.12.1999"],
    ["+33 1 23 45 67 89", "10.0.0.255"],
    ["+15550104081", "10.20.30.40"],
    ["ES91 2100 0418 4502 0005 1332", "4111 1111 1111 1111"],
    ["GB82 WEST 1234 5698 7654 32", "+1 (826) 555-4081"],
])
def test_pseudonyms_of_values_side_by_side(values):
    alone = [pseudonyms.pseudonymise(v, b"test") for v in values]
    assert all(a != v for a, v in zip(alone, values))
    new = pseudonyms.pseudonymise(" ".join(values), b"test")
    assert new == " ".join(alone)
    assert pseudonyms.pseudonymise(new, b"test", back=True) == " ".join(values)


@pytest.mark.parametrize("value, after", [
    # Made up for this test.
    ("+1 (826) 555-4081", " 2023"), ("+33 1 23 45 67 89", " 2023"), ("+15550104081", " 2023"),
    ("ES91 2100 0418 4502 0005 1332", " BIC"), ("ES9121000418450200051332", " BIC CODE"),
])
def test_pseudonyms_end_before_other_words(value, after):
    new = pseudonyms.pseudonymise(value + after, b"test")
    assert new == pseudonyms.pseudonymise(value, b"test") + after != value + after
    assert pseudonyms.pseudonymise(new, b"test", back=True) == value + after


def test_values_inside_a_failed_form_are_found():
    # Made up for this test: the first groups look like an account or card number.
    for before, value in [("AB12 CDEF GHIJ ", "4111 1111 1111 1111"), ("2024 ", "4111 1111 1111 1111"),
                          ("", "AB12CDEF" * 4)]:
        assert pseudonyms.pseudonymise(before + value, b"test") == before + pseudonyms.pseudonymise(value, b"test")
        assert value not in pseudonyms.pseudonymise(before + value, b"test")


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_is_a_permutation(size):
    images = [pseudonyms.permute(i, size, b"k") for i in range(size)]
    assert sorted(images) == list(range(size))
    assert [pseudonyms.permute(i, size, b"k", back=True) for i in images] == list(range(size))


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(9)
    texts = [words(rng, 60) + (" you idiot clown" if i % 4 == 0 else " you kind friend") for i in range(400)]
    docs = frame(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1)],
                                   "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in rows if 200 <= r["doc_id"] < 400)
    untaught = toxicity.fit(docs, labels.limit(0))
    assert untaught.scores([None, "x"]).tolist() == [0.5, 0.5]


def test_languages_and_mixed_spans(spark):
    english, german = "the house and this night with water ", "das haus und diese nacht mit wasser "
    teach = spark.createDataFrame([(english * 20, "en"), (german * 20, "de"), (None, "fr"), ("x", None)],
                                  "text string, lang string")
    model = language_id.fit(teach)
    rows = language_id.identify(frame(spark, [english * 9 + german * 4, german, None, "12 !?"]), model).collect()
    assert [r["lang_pred"] for r in rows] == ["en", "de", "und", "und"]
    assert rows[0]["span_langs"] == ["en", "de"] and rows[0]["span_ends"] == [63, 91]
    assert language_id.fit(teach.limit(0)).identify(["text"])[0] == ["und"]


def brute_components(n, linked):
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *(root[j] for j in range(n) if linked[i][j])]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "x long, y long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


@pytest.mark.parametrize("groups, copies, length, edits", [
    (6, 7, 60, 3),
    (2, 60, 150, 9),  # most copies resemble the least edited ones only, some none
])
def test_similar_documents_equal_brute_force(spark, groups, copies, length, edits):
    rng = random.Random(2)
    texts = list(ODD)
    for _ in range(groups):  # near copies, each with its own edits
        base = words(rng, length, 5000).split()
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(edits)):
                copy[rng.randrange(length)] = "edit%d" % rng.randrange(10 ** 6)
            texts.append(" ".join(copy))
    texts += texts[-3:]

    def grams(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} - {()}

    sets = [grams(t) for t in texts]
    linked = [[bool(a) and 100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    rows = shingle_join.similar_documents(frame(spark, texts), 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(brute_components(len(texts), linked)))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}


def test_near_copies_without_ids(spark):
    rng = random.Random(12)
    base, unique, other = (words(rng, 60, 5000) for _ in range(3))
    rows = [(None, base), (5, base), (7, base + " end"), (None, unique), (None, other), (None, other + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["text_hash"]): r for r in shingle_join.similar_documents(docs).collect()}
    assert len(found) == len(rows) and found.keys() >= {(None, h) for i, h in found if i == 5}
    assert sorted(r["component_id"] or 0 for r in found.values()) == [0, 0, 0, 5, 5, 5]
    assert len({r["component"] for r in found.values()}) == 3
    kept = [tuple(r) for r in shingle_join.one_of_each_group(docs).collect()]
    assert len(kept) == 3 and {(5, base), (None, unique)} < set(kept)


def test_texts_that_no_pair_needs_are_left_out(spark, monkeypatch):
    texts = spark.createDataFrame([(i if i % 3 else None, f"t{i}") for i in range(2000)], "doc_id long, text string")
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    named = texts.where("text like 't1_'").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    found = {row.text for row in shingle_join.perhaps_wanted(texts, named).collect()}
    assert found >= {f"t{i}" for i in range(10, 20)} and len(found) < 15
    monkeypatch.setattr(shingle_join, "SLOTS", 1)
    assert shingle_join.perhaps_wanted(texts, named).count() == 2000


def test_near_copies_leave_after_one_shuffle_of_whole_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "c", "y")],
                                 "doc_id long, text string, source string")
    monkeypatch.setattr(shingle_join, "similar_documents", lambda docs, *rest: docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.lit(1).alias("n_shingles"),
        F.xxhash64("text").alias("component"), F.col("doc_id").alias("component_id")))
    broadcast_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Smaller than any table, as for leaders that are larger than the limit.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        kept = shingle_join.one_of_each_group(docs)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        after_join = plan[:plan.index("SortMergeJoin")]
        assert "Window" in after_join and "Exchange" not in after_join
        assert {tuple(r) for r in kept.collect()} == {(1, "a b", "x"), (None, "c", "y")} and kept.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)


@pytest.mark.parametrize("group", [4000, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_CONTEXTS", group)
    rng = random.Random(4)
    shared = [words(rng, 120, 9999) for _ in range(3)]
    texts = [words(rng, 30, 9999) + rng.choice(shared) + words(rng, 50, 9999) for _ in range(14)]
    texts += [*ODD, texts[0], texts[0], "ab" * 700]
    data = [(t or "").encode() for t in texts]
    count = {}
    for b in data:
        for i in range(len(b) - 399):
            count[b[i:i + 400]] = count.get(b[i:i + 400], 0) + 1
    rows = {r["doc_id"]: r for r in repeated_passages.without_repeats(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 399):
            if count[b[at:at + 400]] > 1:
                gone[at:at + 400] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert hashlib.sha256(rows[i]["kept"]).digest() == hashlib.sha256(kept).digest()
        assert rows[i]["n_removed"] == gone.sum()


def test_repeated_passages_in_rows_without_ids(spark):
    rng = random.Random(13)
    shared = words(rng, 150, 9999)
    # Two of the three go on alike after the passage, so its edge lies in contexts of their own.
    texts = [words(rng, 90, 9999) + "<" + shared + end + words(rng, 90, 9999) for end in (">", "]", ">")]
    schema = "doc_id long, text string"
    named = repeated_passages.without_repeats(spark.createDataFrame([*enumerate(texts)], schema)).collect()
    found = repeated_passages.without_repeats(
        spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], schema)).collect()
    assert {r["doc_id"] or 0: r["kept"] for r in found} == {r["doc_id"]: r["kept"] for r in named}
    assert all(r["n_removed"] >= len(shared) for r in named)


def vectors(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((150, 16))
    near = base[:30] + rng.standard_normal((30, 16)) * 0.05
    rows = [[float(x) for x in v] for v in np.concatenate([base, near, base[:5]]).astype(np.float32)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    return rows, spark.createDataFrame([*enumerate(rows + odd)], "vec_id long, embedding array<float>")


def test_embedding_groups_equal_brute_force(spark, monkeypatch):
    rows, table = vectors(spark)
    monkeypatch.setattr(vector_links, "MISS", 1e-6)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = {r["vec_id"]: r for r in vector_links.linked_vectors(table).collect()}
    roots = brute_components(len(rows), linked.tolist())
    assert len(found) == len(rows) + 4
    for i, root in enumerate(roots):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum() - 1, root)
    assert all(found[len(rows) + i]["n_links"] == 0 for i in range(4))


def test_nearest_embeddings_equal_brute_force(spark):
    rows, table = vectors(spark)
    found = permutation_index.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect()
    data = np.array(rows)
    for query in range(0, len(rows), 20):
        score = data @ data[query]
        order = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != query][:5]
        assert [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == query),
                                            key=lambda r: r["rank"])] == order
    assert permutation_index.nearest(table.limit(0), F.lit(True)).collect() == []


def test_copies_leave_room_for_other_neighbours(monkeypatch):
    monkeypatch.setattr(permutation_index, "LEAST_RERANKED", 100)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((40, 16))
    base = centres[np.arange(2000) % 40] + rng.standard_normal((2000, 16)) * 0.5
    data = np.concatenate([base, np.repeat(base[:1], 1000, 0)])
    pivots, longest = base[:256], np.linalg.norm(data, axis=1).max()
    pivots = np.column_stack([pivots, np.sqrt(longest ** 2 - (pivots ** 2).sum(1))])
    queries = np.arange(0, 2000, 10)
    found = permutation_index.search_block(
        np.arange(3000), data, queries, data[queries], pivots, longest, 20).groupby("query_id")["vec_id"]
    recall = []
    for query in queries:
        order = np.lexsort((np.arange(3000), -(data @ data[query]).round(9)))
        recall.append(len({*order[order != query][:20]} & {*found.get_group(query)}) / 20)
    assert np.mean(recall) > 0.95 and min(recall) >= 0.5
