"""The main text of web pages, found by the template that pages of a host share.

Pages of one host are filled into the same template. Its parts are tokens that occur together:
on each page as often as one another. So tokens (elements by their place in the page, and texts)
are grouped by their occurrence vectors over the host's pages. A class is valid if it holds an
element and covers at least half of the host's pages. An element's place names all elements
around it, so valid classes nest in one another and form the template. Texts of valid classes
are part of it: notices, labels and lines that every page repeats. What is left are its slots,
and those inside the article are the main text.

Vectors are never built: a token's vector is known by the sum of a hash of (page, count), which
is added up like any other sum, however many pages a host has.

The article is what stands in no menu, header, footer, sidebar, notice, advert, form, script or
comment section, by element and by class name; where ``article`` or ``main`` elements hold most
of it, only they count.

Defined results: a null or empty page has an empty text; a page that breaks off in a tag loses
that tag; pages without a host, and hosts with fewer than ``LEAST_PAGES`` pages, have no template;
where repeated texts make up most of an article, the pages are copies and keep them; repeated
rows count each time; an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

import hashlib
import html as markup
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbase.llm.batches import column, slices
from reelbase.operators.common import cut_lineage

LEAST_PAGES = 4
# Share of a host's pages that a class must cover. It also bounds a template: at most twice as
# many texts as a page has on average.
SHARE = 0.5

HOST = r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
# Comments, and elements whose content is not markup; a page may break off inside.
_RAW = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>")
_TAG = re.compile(r"""(?s)<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""")
_CUT_OFF = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_NAMES = re.compile(r"""(?is)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")

# Elements inside a line of text, and elements without content.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
# Elements and class names of what surrounds an article.
AROUND = frozenset(
    "head nav footer aside form menu dialog select button noscript template iframe svg object".split())
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent notice popup modal "
    "newsletter subscribe signup comment comments disqus replies share sharing social related "
    "recommended login search pagination pager toolbar copyright".split())
HEADER = "header"
WHOLE = frozenset(["html", "body", "main", "article"])
MAIN = frozenset(["main", "article"])


class Block(NamedTuple):
    """A line of text: its place, its text, how far outside the article it stands (0: inside,
    1: by class name, 2: by element), whether in a main element, and whether mostly links."""
    place: str
    text: str
    outside: int
    main: bool
    linked: bool


@lru_cache(1 << 16)
def _element(name: str, attributes: str) -> tuple[str, int, bool]:
    """An element's label, how far it takes its content outside, and whether as a header."""
    names = " ".join(value.strip("\"'") for value in _NAMES.findall(attributes))
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    outside = 2 if name in AROUND else int(bool(words & AROUND_NAMES) and name not in ("html", "body"))
    header = name == HEADER or (HEADER in words and name not in WHOLE)
    return f"{name}.{names}" if names else name, outside, header


def blocks(page: str) -> tuple[list[Block], Counter]:
    """The lines of text of a page in order, and how often each element place occurs."""
    page = _CUT_OFF.sub("", _RAW.sub("", page))
    found: list[Block] = []
    places: Counter = Counter()
    # name, place, outside, main
    open_: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
    parts: list[str] = []
    links = [0, False]  # characters inside links, inside a link now

    def end_block() -> None:
        text = " ".join(markup.unescape("".join(parts)).split())
        if text:
            _, place, outside, main = open_[-1]
            found.append(Block(place, text, outside, main, 2 * links[0] > len(text)))
        parts.clear()
        links[0] = 0

    def add(text: str) -> None:
        parts.append(text)
        if links[1]:
            links[0] += len(text)

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in INLINE:
            if name == "a":
                links[1] = not closing
            # A marked stretch, such as a notice in a span, is a block of its own.
            if closing or not attributes or not _element(name, attributes)[1]:
                if not closing or all(entry[0] != name for entry in open_):
                    continue
        elif name in EMPTY:
            add(" ")
            continue
        end_block()
        links[1] = links[1] and name in INLINE
        if closing:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    break
            continue
        if open_[-1][0] == "p" and name not in INLINE:
            open_.pop()
        if name in ENDED_BY.get(open_[-1][0], ()):
            open_.pop()
        label, outside, header = _element(name, attributes)
        _, place, around, main = open_[-1]
        if name == "body":
            around = 0  # a head that was never closed
        if header and not main:
            outside = 2
        place = f"{place}/{label}"
        places[place] += 1
        open_.append((name, place, max(outside, around), main or name in MAIN))
    add(page[at:])
    end_block()
    return found, places


def _number(place: str, text: str = "") -> int:
    digest = hashlib.blake2b(f"{place}\n{text}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def article(found: list[Block], repeated: frozenset[int]) -> str:
    """The text of the article among a page's blocks, without the template's texts."""
    inside = [b for b in found if not b.outside] or [b for b in found if b.outside < 2]
    length = lambda some: sum(len(b.text) for b in some)
    main = [b for b in inside if b.main]
    inside = main if 2 * length(main) >= length(inside) else [b for b in inside if not b.linked]
    own = [b for b in inside if _number(b.place, b.text) not in repeated] if repeated else inside
    return "\n".join(b.text for b in (own if 2 * length(own) >= length(inside) else inside))


def templates(pages: DataFrame) -> DataFrame:
    """(host, repeated): the numbers of the texts that belong to each host's template.

    ``pages`` has the columns ``host`` and ``html``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int, bool], list[int]] = {}
            for part in slices(batch, "html"):
                for host, page in zip(column(part, "host").to_pylist(), column(part, "html").to_pylist()):
                    found, places = blocks(page)
                    tokens = Counter({(_number(place), False): n for place, n in places.items()})
                    tokens.update((_number(b.place, b.text), True) for b in found)
                    tokens[0, False] = 1  # the page itself
                    own = zlib.crc32(page.encode("utf-8", "replace"))
                    for (token, is_text), n in tokens.items():
                        total = sums.setdefault((host, token, is_text), [0, 0])
                        total[0] += 1
                        total[1] += zlib.crc32(b"%d" % n, own)
            hosts, tokens, texts = zip(*sums) if sums else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                pa.array(hosts, pa.string()), pa.array(tokens, pa.int64()), pa.array(texts, pa.bool_()),
                pa.array([n for n, _ in sums.values()], pa.int64()),
                pa.array([vector for _, vector in sums.values()], pa.int64()),
            ], names=["host", "token", "is_text", "pages", "vector"])

    counted = (
        pages.select("host", "html").where("host <> '' and html is not null")
        .mapInArrow(count, "host string, token long, is_text boolean, pages long, vector long")
        .groupBy("host", "token", "is_text")
        .agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector"))
        .where(F.col("pages") >= LEAST_PAGES)
    )
    tokens = cut_lineage(counted)
    whole = tokens.where("token = 0").select("host", F.col("pages").alias("_all"))
    classes = tokens.join(whole, "host").where(F.col("pages") >= SHARE * F.col("_all"))
    elements = classes.where("not is_text").select("host", "pages", "vector").distinct()
    return classes.where("is_text").join(elements, ["host", "pages", "vector"], "left_semi").groupBy(
        "host").agg(F.collect_list("token").alias("repeated"))


def with_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url",
                   out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``out_col`` in place of its html."""
    host = F.lower(F.regexp_extract(F.col(url_col), HOST, 1))
    # Written first: Spark then knows its size and broadcasts it only if that is small.
    found = cut_lineage(templates(pages.select(host.alias("host"), F.col(html_col).alias("html"))))
    kept = [f for f in pages.schema.fields if f.name.lower() not in (html_col.lower(), out_col.lower())]
    packed = pages.select(
        F.struct(*[F.col(f.name) for f in kept]).alias("row") if kept else F.lit(None).alias("row"),
        host.alias("host"), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [
                    article(blocks(page)[0], frozenset(repeated or ())) if page else ""
                    for page, repeated in zip(column(part, "html").to_pylist(),
                                              column(part, "repeated").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [column(part, "row"), pa.array(texts, pa.string())], names=["row", "text"])

    schema = T.StructType([packed.schema["row"], T.StructField("text", T.StringType())])
    return packed.join(found, "host", "left").select("row", "html", "repeated").mapInArrow(
        extract, schema).select(*[F.col("row")[f.name].alias(f.name) for f in kept],
                                F.col("text").alias(out_col))
