"""Importing a CSV catalog folder: append order follows file names, then lines."""

import csv
import os
import tempfile

from reelbase.operators import catalog as cat
from reelbase.schemas import CATALOG_CSV_HEADERS
from reelbase.sources import csv_catalog as csvc


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def row(video_id, title, description="", language="te"):
    values = dict.fromkeys(CATALOG_CSV_HEADERS, "")
    values.update({"Video ID": video_id, "Title": title, "Description": description,
                   "Audio Language": language, "Length (Seconds)": "60", "Views": "12.0"})
    return values


def test_first_row_follows_file_then_line_order(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = CATALOG_CSV_HEADERS
    # b.csv sorts after a.csv although it is written first; c.csv has reordered, padded headers.
    write(f"{root}/b.csv", header, [[row("id1", "from b")[h] for h in header]])
    write(f"{root}/a.csv", header, [
        [row("id2", "a first", 'quote "inside", comma\nand a new line')[h] for h in header],
        [row("id1", "from a")[h] for h in header],
        [row("id2", "a second")[h] for h in header],
    ])
    reordered = list(reversed(header))
    write(f"{root}/c.csv", [f" {h}  " for h in reordered],
          [[row("id3", "from c", language="")[h] for h in reordered]])
    write(f"{root}/notes.txt", ["not a catalog file"], [])
    raw = csvc.import_catalog_csv(spark, root)
    got = {(r.video_id, r.title) for r in cat.dedup_keep_first(raw).collect()}
    assert got == {("id1", "from a"), ("id2", "a first"), ("id3", "from c")}
    rows = raw.orderBy("ingest_seq").collect()
    assert [r.title for r in rows] == ["a first", "from a", "a second", "from b", "from c"]
    assert len({r.ingest_seq for r in rows}) == 5
    assert rows[0].description == 'quote "inside", comma\nand a new line'
    assert rows[0].views == 12 and rows[0].length_seconds == 60
    assert rows[-1].audio_language is None


def test_many_files_in_one_partition(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = CATALOG_CSV_HEADERS
    for f in range(12):
        write(os.path.join(root, f"part{f:02d}.csv"), header,
              [[row(f"v{f}-{i}", f"{f}:{i}")[h] for h in header] for i in range(5)])
    rows = csvc.import_catalog_csv(spark, root).orderBy("ingest_seq").collect()
    assert [r.title for r in rows] == [f"{f}:{i}" for f in range(12) for i in range(5)]


def test_seed_lines_keep_file_and_line_order(spark):
    from reelbase.sources.tables import load_seed_lines

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up seed links; b.txt is written first but sorts after a.txt.
    b_lines = [f"https://www.tubeplex.example/playlist?list=PLb{i:04d}" for i in range(300)]
    a_lines = ["  https://www.tubeplex.example/@name  ", "", "not a link"] + \
        [f"https://www.tubeplex.example/watch?v=a{i:09d}" for i in range(500)]
    for name, lines in (("b.txt", b_lines), ("a.txt", a_lines)):
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")  # forces many splits
        rows = load_seed_lines(spark, root).orderBy("seed_seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert [r.url for r in rows] == a_lines + b_lines
    assert len({r.seed_seq for r in rows}) == len(rows)


def test_rows_are_numbered_where_they_are_read(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("a.csv", "b.csv"):
        write(f"{root}/{name}", CATALOG_CSV_HEADERS, [[row(name, name)[h] for h in CATALOG_CSV_HEADERS]])
    broadcast_limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Smaller than any table, as for a catalog that is larger than the limit.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        raw = csvc.import_catalog_csv(spark, root)
        assert "SortMergeJoin" not in raw._jdf.queryExecution().executedPlan().toString()
        assert [r.title for r in raw.orderBy("ingest_seq").collect()] == ["a.csv", "b.csv"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
