"""Page-chain walk against a brute-force walk over small hand-built playlists."""

import datetime as dt

from reelbase.operators.expand import expand_playlists, follow_page_chains
from reelbase.schemas import PLAYLIST_ITEMS_SCHEMA

T0 = dt.datetime(2026, 1, 1)


def page(playlist, token, next_token, first_pos, n, fetched=T0, prefix="v"):
    return [(playlist, token, next_token, first_pos + i, f"{prefix}{playlist}{first_pos + i}", fetched)
            for i in range(n)]


ROWS = (
    # clean chain of three pages
    page("A", None, "a1", 0, 3) + page("A", "a1", "a2", 3, 3) + page("A", "a2", None, 6, 2)
    # second page landed twice, later copy wins for its items
    + page("B", None, "b1", 0, 2) + page("B", "b1", None, 2, 2)
    + page("B", "b1", None, 2, 2, T0 + dt.timedelta(days=1), prefix="w")
    # broken chain: b2 never landed, so b3 is unreachable; x9 is a stale orphan
    + page("C", None, "c2", 0, 2) + page("C", "c3", None, 4, 2) + page("C", "x9", "c3", 9, 1)
    # cycle: d1 points back to d1's predecessor token
    + page("D", None, "d1", 0, 1) + page("D", "d1", "d2", 1, 1) + page("D", "d2", "d1", 2, 1)
    # no first page at all
    + page("E", "e1", None, 0, 2)
    # one video at two positions
    + [("F", None, None, 0, "same", T0), ("F", None, None, 1, "same", T0)]
)


def brute_force(rows):
    pages = {}
    for pl, tok, nxt, pos, vid, fetched in rows:
        key = (pl, tok)
        cur = pages.setdefault(key, {"next": (fetched, nxt), "items": {}})
        if fetched >= cur["next"][0]:
            cur["next"] = (fetched, nxt)
        old = cur["items"].get(pos)
        if old is None or fetched > old[0]:
            cur["items"][pos] = (fetched, vid)
    out, items = {}, set()
    for pl in sorted({r[0] for r in rows}):
        visited, tok, complete = [], None, False
        if (pl, None) in pages:
            while (pl, tok) in pages and tok not in visited:
                visited.append(tok)
                tok = pages[(pl, tok)]["next"][1]
                if tok is None:
                    complete = True
                    break
        positions = {}
        for v in visited:
            for pos, (fetched, vid) in pages[(pl, v)]["items"].items():
                if pos not in positions or fetched > positions[pos][0]:
                    positions[pos] = (fetched, vid)
        items |= {(pl, pos, vid) for pos, (_, vid) in positions.items()}
        tokens = {t for (p, t) in pages if p == pl and t is not None}
        out[pl] = (len(visited), len(positions), complete, len(tokens - set(visited)))
    return out, items


def test_chains_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, PLAYLIST_ITEMS_SCHEMA)
    expected, expected_items = brute_force(ROWS)
    got = {r.playlist_id: (r.pages_reached, r.items_reached, r.complete, r.orphan_pages)
           for r in follow_page_chains(df).collect()}
    assert got == expected
    got_items = {(r.playlist_id, r.position, r.video_id) for r in expand_playlists(df).collect()}
    assert got_items == expected_items


def test_long_chain(spark):
    rows = []
    for i in range(40):
        tok = None if i == 0 else f"p{i}"
        rows += page("L", tok, f"p{i + 1}" if i < 39 else None, i * 2, 2)
    df = spark.createDataFrame(rows, PLAYLIST_ITEMS_SCHEMA)
    (r,) = follow_page_chains(df).collect()
    assert (r.pages_reached, r.items_reached, r.complete, r.orphan_pages) == (40, 80, True, 0)


def test_landed_chains_match_brute_force(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = spark.read.parquet(f"{folder}/playlist_items.parquet")
    rows = [tuple(r) for r in df.select(*PLAYLIST_ITEMS_SCHEMA.fieldNames()).collect()]
    expected, expected_items = brute_force(rows)
    got = {r.playlist_id: (r.pages_reached, r.items_reached, r.complete, r.orphan_pages)
           for r in follow_page_chains(df).collect()}
    assert got == expected
    got_items = {(r.playlist_id, r.position, r.video_id) for r in expand_playlists(df).collect()}
    assert got_items == expected_items
