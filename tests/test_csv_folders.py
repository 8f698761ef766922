"""Lenient CSV scans against pandas, and appends to a CSV folder. All files are made up."""

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelbase.schemas import CATALOG_COLUMNS, CATALOG_SCHEMA
from reelbase.sources import csv_catalog as csvc

HEADER = "Video ID,Title,Audio Language"


def write(root, name, text):
    with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as out:
        out.write(text)


def scanned(spark, root, names):
    got = {name: [] for name in names}
    rows = csvc.scan_catalog(spark, root, tolerant=True, with_position=True).orderBy("source_file", "_pos")
    for r in rows.collect():
        got[os.path.basename(r["source_file"])].append((r["video_id"], r["title"], r["audio_language"]))
    return got


def test_quotes_are_read_as_leniently_as_by_pandas(spark):
    rng = random.Random(3)
    insides = ["a", 'q""q', "x,y", "l\nm", "", "é"]
    root, expected = tempfile.mkdtemp(prefix="run-", dir="/tmp"), {}
    for i in range(400):
        rows = []
        for _ in range(rng.randrange(1, 4)):
            rows.append(",".join(
                rng.choice([rng.choice(["a", "b c", "", " x ", 'a"b', 'a""']), f'"{rng.choice(insides)}"',
                            f'"{rng.choice(insides)}"' + rng.choice(["def", " ", 'd"e', 'd""'])])
                for _ in range(rng.choice([2, 3, 3, 3]))))
        name = f"f{i:03d}.csv"
        write(root, name, HEADER + "\n" + "\n".join(rows) + rng.choice(["\n", ""]))
        read = pd.read_csv(f"{root}/{name}", dtype=str, keep_default_na=False)
        expected[name] = [tuple(v if isinstance(v, str) and v else None for v in r)
                          for r in read.itertuples(index=False)]
    assert scanned(spark, root, expected) == expected


@pytest.mark.parametrize("record", ['a,"never closed,te', "a,b,c,d", "a,b,c,", 'a,b,"c'])
def test_files_that_do_not_parse_are_left_out(spark, record):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(root, "bad.csv", f"{HEADER}\ngood,b,c\n{record}\n")
    write(root, "wide.csv", f"{HEADER},Other,More\n1,2,3,4,5\n")
    write(root, "good.csv", f'{HEADER}\nv1,"abc"def\n')
    assert scanned(spark, root, ["bad.csv", "wide.csv", "good.csv"]) == {
        "bad.csv": [], "wide.csv": [("1", "2", "3")], "good.csv": [("v1", "abcdef", None)]}


def catalog(spark, ids):
    """Catalog rows with texts that need quoting."""
    return spark.createDataFrame(
        [(i, f'{i}, "x"\ny', None, None, "", "Music", "", 5, None, "te", 7, "", n) for n, i in enumerate(ids)],
        CATALOG_SCHEMA)


def test_appended_rows_are_seen_whole_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write(root, "zz.csv", HEADER + "\nfirst,t,te\n")
    csvc.append_catalog_csv(catalog(spark, ["b", "c"]).coalesce(1), root)
    # An append that was stopped: some rows are written, but the job never committed.
    stopped = csvc.append_catalog_csv(catalog(spark, ["lost"]), root)
    os.remove(f"{stopped}/_SUCCESS")
    ids = lambda df: [r["video_id"] for r in df.collect()]
    assert sorted(ids(csvc.scan_catalog(spark, root))) == ["b", "c", "first"]
    assert csvc.append_catalog_csv(catalog(spark, ["a"]), root) > stopped
    rows = csvc.import_catalog_csv(spark, root).orderBy("ingest_seq")
    assert ids(rows) == ["first", "b", "c", "a"]
    assert rows.where(F.col("video_id") == "b").select("title", "views").first() == ('b, "x"\ny', 7)
    assert rows.columns == CATALOG_COLUMNS


def test_only_distinct_headers_reach_the_driver(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(30):
        write(root, f"{i:02d} %+.csv", f"{HEADER}\nv{i},t,te\n" if i % 3 else f" Title ,Video ID\nt,v{i}\n")
    files, widest = csvc._layouts(spark, csvc.catalog_paths(spark, root), None)
    assert files.count() == 30 and widest == 3
    assert files.select("_places").distinct().count() == 2
    rows = csvc.import_catalog_csv(spark, root).orderBy("ingest_seq").collect()
    assert [r["video_id"] for r in rows] == [f"v{i}" for i in range(30)]
    assert {r["title"] for r in rows} == {"t"}
