"""Expanding seeds into video ids: page chains, playlists, channel searches, handles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbase.operators.common import cut_lineage, first_per_key, latest_per_key, written_table
from reelbase.sources.storage import remove_own_folder

# Page key of a playlist's first page, whose page token is null. Real tokens are
# printable text, so this control character never collides with one.
FIRST_PAGE = "\u0001"

# Row kinds of the walk's state table.
VISITED = "visited"
JUMP = "jump"


def _page_links(playlist_items: DataFrame) -> DataFrame:
    """One row per landed page: (playlist_id, page, next_page) from its latest copy."""
    pages = playlist_items.select(
        "playlist_id",
        F.coalesce("page_token", F.lit(FIRST_PAGE)).alias("page"),
        F.col("next_page_token").alias("next_page"),
        "fetched_at",
        "position",
    )
    return latest_per_key(pages, ["playlist_id", "page"], "fetched_at", "position").select(
        "playlist_id", "page", "next_page"
    )


def reached_pages(playlist_items: DataFrame) -> DataFrame:
    """Pages visited by walking each playlist's chain from its first page.

    Returns (playlist_id, page, next_page) per visited page; see ``walk_page_chains``.
    """
    return walk_page_chains(playlist_items)[1]


def walk_page_chains(playlist_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk each playlist's page chain from its first page.

    The walk follows next_page_token to the page with that token and stops at a null
    token, a token no landed page has, or a page already visited. Instead of one join
    per page, it doubles the jump length every round (pointer jumping): after round k
    every page within 2**k steps of the first page is known, so a playlist of P pages
    needs ceil(log2(P)) rounds, each a join keyed by (playlist_id, page) that no hot
    playlist can skew. The visited set and the jump table travel as one state table
    that is written as a table in the shared folder every round: one job per round and a
    short lineage.

    Returns (landed pages, visited pages), both as (playlist_id, page, next_page): one
    row per landed page (its latest copy), and the subset the walk reached.
    """
    links = cut_lineage(_page_links(playlist_items))
    longest = links.groupBy("playlist_id").count().agg(F.max("count")).first()[0] or 0
    rounds = math.ceil(math.log2(longest)) if longest > 1 else 0

    # jump: the page 2**k steps ahead; pages whose chain ends earlier have no row.
    landed = links.select("playlist_id", F.col("page").alias("next_page"))
    jumps = links.join(landed, ["playlist_id", "next_page"], "left_semi").select(
        "playlist_id", "page", F.col("next_page").alias("jump")
    )
    visited = links.where(F.col("page") == FIRST_PAGE).select(
        "playlist_id", "page", F.lit(None).cast("string").alias("jump")
    )
    # The first doubling is built from ``links`` directly, in the same job that writes
    # the initial state, so a walk of r rounds runs r jobs after the page table.
    if rounds:
        visited, jumps = _double(visited.select("playlist_id", "page"), jumps)
    state, state_path = written_table(_state(visited, jumps, rounds > 1), "walk")
    for left in range(rounds - 2, -1, -1):
        visited = state.where(F.col("kind") == VISITED).select("playlist_id", "page")
        jumps = state.where(F.col("kind") == JUMP).select("playlist_id", "page", "jump")
        grown, doubled = _double(visited, jumps)
        state, new_path = written_table(_state(grown, doubled, left > 0), "walk")
        # The previous round's table was written by this walk and is no longer read.
        remove_own_folder(playlist_items.sparkSession, state_path)
        state_path = new_path
    reached = state.where(F.col("kind") == VISITED).select("playlist_id", "page")
    return links, reached.join(links, ["playlist_id", "page"])


def _double(visited: DataFrame, jumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round: pages within twice the reach, and jumps of twice the length."""
    stepped = visited.join(jumps, ["playlist_id", "page"]).select(
        "playlist_id", F.col("jump").alias("page")
    )
    grown = visited.unionByName(stepped).distinct().withColumn(
        "jump", F.lit(None).cast("string")
    )
    doubled = (
        jumps.alias("a")
        .join(jumps.alias("b"), (F.col("a.playlist_id") == F.col("b.playlist_id"))
              & (F.col("a.jump") == F.col("b.page")))
        .select(F.col("a.playlist_id"), F.col("a.page"), F.col("b.jump"))
    )
    return grown, doubled


def _state(visited: DataFrame, jumps: DataFrame, goes_on: bool) -> DataFrame:
    """The state of a round; the last round needs no jumps."""
    state = _tag(visited, VISITED)
    return state.unionByName(_tag(jumps, JUMP)) if goes_on else state


def _tag(df: DataFrame, kind: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), "playlist_id", "page", "jump")


def _items_on(playlist_items: DataFrame, pages: DataFrame) -> DataFrame:
    """Latest landed row per (playlist_id, position) among rows on the given pages."""
    rows = playlist_items.withColumn("page", F.coalesce("page_token", F.lit(FIRST_PAGE)))
    on_pages = rows.join(pages.select("playlist_id", "page"), ["playlist_id", "page"], "left_semi")
    return first_per_key(
        on_pages, ["playlist_id", "position"], [F.col("fetched_at").desc(), F.col("video_id")]
    ).select("playlist_id", "position", "video_id")


def expand_playlists(playlist_items: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Every (playlist_id, position, video_id) on pages reachable from the first page."""
    pages = reached_pages(playlist_items) if pages is None else pages
    return _items_on(playlist_items, pages)


def follow_page_chains(playlist_items: DataFrame) -> DataFrame:
    """Per playlist: pages and items reached, whether the chain ended cleanly, orphans.

    Page counts come from one aggregation over the page-level table (one row per
    landed page, a fiftieth of the item rows) flagged with the walk's result.
    """
    links, pages = walk_page_chains(playlist_items)
    flagged = links.join(
        pages.select("playlist_id", "page", F.lit(True).alias("_reached")),
        ["playlist_id", "page"], "left",
    )
    reached = F.col("_reached").isNotNull()
    per_playlist = flagged.groupBy("playlist_id").agg(
        F.count(F.when(reached, F.lit(1))).alias("pages_reached"),
        F.max(reached & F.col("next_page").isNull()).alias("_ended"),
        F.count(F.when(~reached & (F.col("page") != FIRST_PAGE), F.lit(1))).alias("orphan_pages"),
    )
    items = _items_on(playlist_items, pages).groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("items_reached")
    )
    return per_playlist.join(items, "playlist_id", "left").select(
        "playlist_id",
        F.col("pages_reached").cast("bigint").alias("pages_reached"),
        F.coalesce("items_reached", F.lit(0)).cast("bigint").alias("items_reached"),
        F.col("_ended").alias("complete"),
        F.col("orphan_pages").cast("bigint").alias("orphan_pages"),
    )


def expand_channels_search(channel_search: DataFrame) -> DataFrame:
    """Distinct (channel_id, video_id) pairs of search hits that are videos."""
    return (
        channel_search.where(F.col("video_id").isNotNull())
        .select("channel_id", "video_id")
        .distinct()
    )


def expand_channels_uploads(channels: DataFrame, playlist_items: DataFrame,
                            pages: DataFrame | None = None) -> DataFrame:
    """(channel_id, position, video_id) through each channel's uploads playlist.

    ``channels`` is the flattened channel lookup table (with ``uploads_playlist``).
    """
    uploads = channels.where(F.col("uploads_playlist").isNotNull()).select(
        "channel_id", F.col("uploads_playlist").alias("playlist_id")
    )
    own_items = playlist_items.join(uploads.select("playlist_id").distinct(), "playlist_id", "left_semi")
    videos = expand_playlists(own_items, pages)
    return uploads.join(videos, "playlist_id").select("channel_id", "position", "video_id")


def resolve_handles(handles: DataFrame, handle_search: DataFrame) -> DataFrame:
    """Channel id of each handle's top hit in its latest search; null without hits.

    ``handles`` has one column ``handle``. Only the rows of the latest fetch count; the
    smallest hit_rank wins, ties to the smallest channel_id.
    """
    handles = handles.distinct()
    handle_search = handle_search.join(handles, "handle", "left_semi")
    latest_fetch = handle_search.groupBy("handle").agg(F.max("fetched_at").alias("fetched_at"))
    hits = handle_search.join(latest_fetch, ["handle", "fetched_at"])
    top = first_per_key(hits, ["handle"], [F.col("hit_rank"), F.col("channel_id")])
    return handles.join(top.select("handle", "channel_id"), "handle", "left")


# ----- DuckDB SQL stating the expected result over the landed tables (for tests) -----

EXPAND_CHANNELS_SEARCH_SQL = """
SELECT DISTINCT channel_id, video_id FROM channel_search WHERE video_id IS NOT NULL
"""
