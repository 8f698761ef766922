"""List text: any list of texts comes back as it was written. All lists are made up."""

import ast
import random

from pyspark.sql import functions as F

from reelbase.functions.lists import is_list_literal, list_literal, parse_list_text, stored_list

ALPHABET = ["'", '"', "\\", "\n", "\r", "\t", ",", ", ", "[", "]", "n", "x41", "u0041", " ", "a", "é", "🎬", "\x00", "\x85"]


def random_lists(n):
    rng = random.Random(8)
    return [["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(7))) for _ in range(rng.randrange(4))]
            for _ in range(n)]


def test_any_list_of_texts_comes_back(spark):
    lists = random_lists(1500) + [[], [""], ["", ""], ["it's \"x\""], ["C:\\new"], ["[a]"], ["['a']"]]
    df = spark.createDataFrame([(i, values) for i, values in enumerate(lists)], "i int, v array<string>")
    got = df.select("i", list_literal(F.col("v")).alias("text"), stored_list(F.col("v")).alias("stored")).select(
        "i", "text", "stored", is_list_literal(F.col("text")).alias("whole"),
        parse_list_text(F.col("text")).alias("back"), parse_list_text(F.col("stored")).alias("kept"))
    for row in got.collect():
        values = lists[row["i"]]
        assert row["whole"] and row["back"] == values and row["kept"] == values
        # Python reads the same literals, but for characters that it wants escaped.
        if not any("\x00" in v for v in values):
            assert ast.literal_eval(row["text"]) == values
        if all(v and not set(v) & set(",[]") for v in values):
            assert row["stored"] == ", ".join(values)


def test_literals_written_elsewhere(spark):
    lists = [[v.replace("\x00", "\x7f") for v in values] for values in random_lists(1500)]
    cases = [(repr(values), values) for values in lists]
    # In double quotes only with an apostrophe inside.
    cases = [(text, values) for text, values in cases if '"' not in text or "'" in "".join(values)]
    cases += [(r"['\x41\u00e9\U0001F3AC']", ["Aé🎬"])]
    df = spark.createDataFrame(cases, "text string, v array<string>")
    assert df.where(~is_list_literal(F.col("text")) | (parse_list_text(F.col("text")) != F.col("v"))).collect() == []


def test_other_text_is_no_literal(spark):
    texts = ["", "a", "[HD] film, [4K]", "['a'", "['a' ]", "['a','b']", "['a'b']", '["a"]', r"['\d']", r"['\ud83d']",
             r"['\U00110000']", "['a'], ['b']", " ['a']", "['a']\n", "['a\\']"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(is_list_literal(F.col("t"))).collect() == []
    assert len(df.select(parse_list_text(F.col("t"))).collect()) == len(texts)
