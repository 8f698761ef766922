"""Seed-link rules: each dialect maps a url column to (url_type, identifier).

Rules are tried in order and the first that matches wins; no match gives nulls. All
rules are case-sensitive and ignore the host except where a rule names it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIALECTS = ("current", "legacy", "extractor")



def trimmed(url: Column) -> Column:
    """The url with leading and trailing white space (tabs, newlines too) removed."""
    return F.regexp_replace(url, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def _first(rules: list[tuple[Column, str, Column]]) -> tuple[Column, Column]:
    """Turn ordered (condition, type, identifier) rules into two columns."""
    url_type = None
    identifier = None
    for cond, kind, ident in rules:
        if url_type is None:
            url_type = F.when(cond, F.lit(kind))
            identifier = F.when(cond, ident)
        else:
            url_type = url_type.when(cond, F.lit(kind))
            identifier = identifier.when(cond, ident)
    return url_type, identifier


def _regex_rule(url: Column, pattern: str, kind: str) -> tuple[Column, str, Column]:
    return url.rlike(pattern), kind, F.regexp_extract(url, pattern, 1)


def current_rules(url: Column) -> tuple[Column, Column]:
    """Current rules: playlist, video, channel id, handle (regex search)."""
    return _first([
        _regex_rule(url, r"playlist\?list=([^&]+)", "playlist"),
        _regex_rule(url, r"(?:watch\?v=|/v/)([A-Za-z0-9_-]+)", "video"),
        _regex_rule(url, r"/channel/([^/]+)", "channel_id"),
        _regex_rule(url, r"@([^/]+)", "handle"),
    ])


def legacy_rules(url: Column) -> tuple[Column, Column]:
    """Legacy rules: containment tests and plain-text splits, short links included."""
    def after(text: Column, marker: str) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(2))

    def upto(text: Column, marker: str) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(1))

    return _first([
        (url.contains("playlist?list="), "playlist", after(url, "list=")),
        (url.contains("watch?v="), "video", upto(after(url, "watch?v="), "&")),
        (url.contains("tpx.example/"), "video", upto(after(url, "tpx.example/"), "?")),
        (url.contains("shorts/"), "video", upto(after(url, "shorts/"), "?")),
        (url.contains("/channel/"), "channel_id", after(url, "/channel/")),
        (url.contains("@"), "handle", after(url, "@")),
    ])


def extractor_rules(url: Column) -> tuple[Column, Column]:
    """Extractor rules: branch by containment; a failed branch does not fall through."""
    is_video = url.contains("tubeplex.example/watch") | url.contains("tpx.example")
    is_playlist = url.contains("tubeplex.example/playlist")
    is_channel = url.contains("tubeplex.example/channel") | url.contains("@")

    vid_pattern = r"[?&]v=([A-Za-z0-9_-]+)"
    video_id = F.when(url.contains("tpx.example"), F.substring_index(url, "/", -1)).when(
        url.rlike(vid_pattern), F.regexp_extract(url, vid_pattern, 1)
    )
    list_pattern = r"list=([A-Za-z0-9_-]+)"
    playlist_id = F.when(url.rlike(list_pattern), F.regexp_extract(url, list_pattern, 1))
    channel = F.when(url.contains("/channel/"), F.substring_index(url, "/channel/", -1)).when(
        url.contains("/@"), F.substring_index(url, "/@", -1)
    )

    identifier = F.when(is_video, video_id).when(is_playlist, playlist_id).when(is_channel, channel)
    branch = (
        F.when(is_video, F.lit("video"))
        .when(is_playlist, F.lit("playlist"))
        .when(is_channel, F.lit("channel"))
    )
    url_type = F.when(identifier.isNotNull(), branch)
    return url_type, identifier


def classify(url: Column, dialect: str = "current") -> tuple[Column, Column]:
    """(url_type, identifier) of a trimmed url under one dialect's rules."""
    clean = trimmed(url)
    if dialect == "current":
        return current_rules(clean)
    if dialect == "legacy":
        return legacy_rules(clean)
    if dialect == "extractor":
        return extractor_rules(clean)
    raise ValueError(f"unknown url dialect {dialect!r}; expected one of {DIALECTS}")
