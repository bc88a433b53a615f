"""The main text of web pages.

The words of a page, menus and all, are its token stream. The suffixes of all
streams of a host, put in order, show which long runs of words stand on a good share
of its pages; those runs are boilerplate. Markup then checks this block by block: what
clearly belongs to an article or main element stays, even where other pages repeat it,
and menus, notices, adverts, forms and comments go, even where no other page has them.
The suffix order decides the rest: pages that mark no such element, and parts of an
article whose names only hint at something else.

Suffixes need to be in order by their first ``RUN`` words only: every ``RUN`` words of
a longer shared run are a shared run too, so these cover it. A large host's pages are
dealt out in groups, and what the groups find is added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.llm.batches import text_slices, word_codes
from cauce.sources.tables import read_table

#: Words in the shortest run that counts, a power of two.
RUN = 8
#: Boilerplate stands on this share of a host's distinct pages, and on at least so many of them (on all where the host has fewer).
SHARE, FEW_PAGES = 0.3, 4
#: A host with more html than this is dealt out in groups of about this size, each of at least so many pages.
GROUP_BYTES, GROUP_PAGES = 1 << 20, 200
# What markup says of a block: it is text, it is not, or the host has to tell.
TEXT, NOT_TEXT, OPEN = "+-?"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that show no text of the page, and those that set aside what they hold.
SILENT = frozenset("script style noscript template button select textarea iframe svg canvas object title".split())
ASIDE = frozenset("nav footer aside dialog menu".split())
# Whole class names, ids and roles that mark a part of a page as something other than its text.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement ad-banner ad-container ad-slot banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies cookie-banner cookie-consent"
    " cookie-notice footer site-footer masthead menu main-menu nav navbar navigation main-nav site-nav newsletter newsletter-signup notice notices popup promo promoted related"
    " related-articles related-posts share share-buttons sharing sidebar signup social social-links social-share sponsor sponsored subscribe widget".split()
)
NAME_PART = re.compile(r"[a-z]+")
COMMENT_NAMES = frozenset("comment comments comment-form comment-list comments-area disqus disqus_thread replies respond".split())
FORM_NAMES = frozenset(["form"])
#: Elements that end an open one without an end tag.
ENDED_BY = {
    "p": frozenset("address article aside blockquote dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header li main menu nav ol p pre section table td th tr ul".split()),
    "li": frozenset(["li"]),
    **dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])),
    **dict.fromkeys(("td", "th"), frozenset(["td", "th", "tr"])),
    "tr": frozenset(["tr"]),
}
#: Articles among comments are comments: they count as set aside deeper than any other.
COMMENTS = 1000


class _Place(NamedTuple):
    """An open element and what it makes of the text in it."""

    tag: str
    silent: int = 0  # 1 in a phrase that is set aside, 2 where no text of the page can stand
    apart: int = 0  # how many elements around it are set aside
    main: int | None = None  # the same count for the main element it belongs to
    form: bool = False
    hint: bool = False  # a name around it has a part that may mean something other than text


class _Blocks(HTMLParser):
    """Collects the blocks of text of a page with the place of each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, _Place]] = []
        self.parts: list[str] = []
        self.places = [_Place("")]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append((text, self.places[-1]))

    def _end_implied(self, tag: str) -> None:
        at = len(self.places) - 1
        while self.places[at].tag in INLINE:
            at -= 1
        if tag in ENDED_BY.get(self.places[at].tag, ()):
            del self.places[at:]
            self._end_implied(tag)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
            self._end_implied(tag)
        if tag in VOID or tag in ("html", "head", "body"):
            return
        _, silent, apart, main, form, hint = self.places[-1]
        if silent == 2 or tag in SILENT:
            self.places.append(_Place(tag, 2, apart, main, form))
            return
        attributes = dict(attrs)
        names = set(" ".join(attributes.get(a) or "" for a in ("class", "id", "role")).lower().split()) if attributes else frozenset()
        comments = not COMMENT_NAMES.isdisjoint(names)
        if comments or tag in ASIDE or (tag == "header" and main is None) or "hidden" in attributes or not ASIDE_NAMES.isdisjoint(names):
            if tag in INLINE:
                silent = 1
            else:
                apart, main = apart + (COMMENTS if comments else 1), None
        if tag in ("article", "main") or (attributes.get("role") or "").lower() == "main":
            # A form or an open phrase around the main element does not take its text away.
            silent, apart, form, hint = 0, apart + silent, False, False
            main = apart if main is None else main
        elif tag == "form" or not FORM_NAMES.isdisjoint(names):
            form = True
        elif names:
            hint = hint or any(not ASIDE_NAMES.isdisjoint(NAME_PART.findall(name)) for name in names)
        self.places.append(_Place(tag, silent, apart, main, form, hint))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # HTML ignores the slash of <p/>

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.places) - 1, 0, -1):
            place = self.places[at]
            if place.tag == tag:
                del self.places[at:]
                return
            # A stray end tag ends neither the block around a phrase nor the main element.
            if (tag in INLINE and place.tag not in INLINE) or (place.tag in ("article", "main") and not place.apart):
                return

    def handle_data(self, data):
        if not self.places[-1].silent:
            self.parts.append(data)


def _length(blocks: list[tuple[str, _Place]]) -> int:
    return sum(len(text) for text, _ in blocks)


def page_blocks(html: str) -> tuple[list[str], str]:
    """All blocks of a page in order, and what markup says of each, one character a block.

    Text are the blocks of the main element; where the page marks none, the host has to
    tell. Where all main elements stand in parts that look set aside, those in the fewest
    such parts count, unless the page has more text beside them. A form that holds
    most of the text is the page itself and stays. So do parts of a main element whose
    names hint at something else; with less text in them, the host has to tell.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    plain = [b for b in parser.blocks if not b[1].apart]
    main = [b for b in parser.blocks if b[1].main is not None]
    level = min((place.main for _, place in main), default=0)
    main = [b for b in main if b[1].main == level]
    beside = plain and level and (level >= COMMENTS or _length(plain) > _length(main))
    marked = bool(main) and not beside
    chosen = main if marked else plain
    outside = [b for b in chosen if not b[1].form]
    kept = outside if 2 * _length(outside) >= _length(chosen) else chosen
    unsure = [b for b in kept if b[1].hint] if marked else kept
    if marked and 2 * _length(unsure) > _length(kept):
        unsure = []
    said = {id(b): TEXT for b in kept} | {id(b): OPEN for b in unsure}
    return [text for text, _ in parser.blocks], "".join(said.get(id(b), NOT_TEXT) for b in parser.blocks)


def page_text(html: str) -> str:
    """The text of a page as far as markup alone can tell, blocks joined by one space."""
    return _kept(*page_blocks(html))


def _kept(blocks: list[str], marks: str) -> str:
    return " ".join(block for block, mark in zip(blocks, marks, strict=True) if mark != NOT_TEXT)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html", 4 << 20):
        pages = [page_blocks(html) for html in part.column("html").to_pylist()]
        # White space inside a block is one space, so a line feed can part the blocks.
        columns = {name: part.column(name) for name in ("page_id", "url", "host", "groups", "part")}
        columns["stream"] = pa.array(["\n".join(blocks) for blocks, _ in pages], pa.string())
        columns["marks"] = pa.array([marks for _, marks in pages], pa.string())
        columns["marked"] = pa.array([TEXT in marks for _, marks in pages], pa.bool_())
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def suffix_ranks(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The place of every suffix in the order by its first ``RUN`` words; -1 where no other suffix begins with them.

    Ranks by one word give those by two, these those by four, and so on. Suffixes
    that are alone with their first words drop out on the way. ``offsets`` part the
    streams; a suffix with fewer words than ``RUN`` left in its own has no place.
    """
    ranks, width = codes.astype(np.int64), 1
    while width < RUN:
        at = np.flatnonzero((ranks[:-width] >= 0) & (ranks[width:] >= 0))
        _, places, found = np.unique(ranks[at] * len(codes) + ranks[at + width], return_inverse=True, return_counts=True)
        ranks = np.full(len(codes), -1)
        ranks[at] = np.where(found[places] > 1, places, -1)
        width *= 2
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
    ranks[left < RUN] = -1
    return ranks


def _common_runs(key: tuple[pa.Scalar, ...], pages: pa.Table) -> pa.Table:
    """The runs that a group of pages shares, each with the number of distinct pages; the empty run stands for all of them.

    A run that is common on the whole host is on more than half that share of any group.
    """
    texts = {_kept(stream.split("\n") if stream else [], marks): i for i, (stream, marks) in enumerate(zip(pages["stream"].to_pylist(), pages["marks"].to_pylist(), strict=True))}
    texts.pop("", None)
    codes, offsets, words = word_codes(pages["stream"].take(pa.array(sorted(texts.values()), pa.int64())).combine_chunks())
    ranks = suffix_ranks(codes, offsets)
    page = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.flatnonzero(ranks >= 0)
    order = at[np.argsort(ranks[at], kind="stable")]
    first = np.flatnonzero(np.diff(ranks[order], prepend=-1))
    new_page = (np.diff(page[order], prepend=-1) != 0) | (np.diff(ranks[order], prepend=-1) != 0)
    found = np.add.reduceat(new_page, first, dtype=np.int64) if len(first) else first
    common = found >= max(2, SHARE / 2 * len(texts))
    starts = order[first[common]]
    runs = [" ".join(words.take(pa.array(codes[i : i + RUN])).to_pylist()) for i in starts]
    n = len(runs) + 1
    columns = [pa.array([k.as_py()] * n, k.type) for k in key[:2]]
    groups = pa.array([pages["groups"][0].as_py()] * n, pa.int32())
    return pa.table([*columns, groups, pa.array(["", *runs], pa.string()), pa.array([len(texts), *found[common]], pa.int64())], ["host", "marked", "groups", "run", "found"])


def boilerplate(pages: DataFrame) -> DataFrame:
    """``(host, marked, part, run)``: the runs on a good share of a host's distinct pages, for each of its groups.

    Pages with text that markup is sure of (``marked``) and pages without are counted
    apart, as they come from different templates. Pages of a group with equal texts count
    as one, so copies keep their text. Pages that differ in a single word are different pages.
    """
    groups = pages.groupBy("host", "marked", "part").applyInArrow(_common_runs, "host string, marked boolean, groups int, run string, found long")
    runs = groups.groupBy("host", "marked", "run").agg(F.sum("found").alias("found"), F.max("groups").alias("groups"))
    n = F.max(F.when(F.col("run") == "", F.col("found"))).over(Window.partitionBy("host", "marked"))
    shared = runs.withColumn("n", n).where("run <> ''").where(F.col("found") >= F.greatest(F.least("n", F.lit(FEW_PAGES)), SHARE * F.col("n")))
    return shared.select("host", "marked", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"), "run")


def _covered(streams: pa.Array, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which words of all streams stand in one of the runs, and the offsets of the streams."""
    codes, offsets, _ = word_codes(pa.concat_arrays([streams, runs]))
    ranks = suffix_ranks(codes, offsets)
    ends = offsets[: len(streams) + 1]
    wanted = np.zeros(len(codes) + 1, bool)
    wanted[ranks[offsets[len(streams) : -1]]] = True
    wanted[-1] = False  # the place of suffixes without one
    steps = np.zeros(ends[-1] + RUN + 1, np.int64)
    starts = np.flatnonzero(wanted[ranks[: ends[-1]]])
    steps[starts] += 1
    steps[starts + RUN] -= 1
    return np.cumsum(steps)[: ends[-1]] > 0, ends


def _cut(blocks: list[str], marks: str, covered: np.ndarray) -> str:
    """The text of a page: what markup leaves open goes where a run of the host covers it."""
    kept, at = [], 0
    for block, mark in zip(blocks, marks, strict=True):
        words = block.split(" ")
        if mark == OPEN:
            kept += [word for word, gone in zip(words, covered[at : at + len(words)], strict=True) if not gone]
        elif mark == TEXT:
            kept.append(block)
        at += len(words)
    return " ".join(kept)


def _check(pages: pa.Table, runs: pa.Table) -> pa.Table:
    """The texts of a group of pages, from the runs of their host and what markup says of each block."""
    streams = pages["stream"].combine_chunks()
    texts, shared = [], np.zeros(len(streams), np.int64)
    covered, ends = _covered(streams, runs["run"].combine_chunks()) if len(runs) else (None, None)
    for i, (stream, marks) in enumerate(zip(streams.to_pylist(), pages["marks"].to_pylist(), strict=True)):
        blocks = stream.split("\n") if stream else []
        here = covered[ends[i] : ends[i + 1]] if len(runs) else shared[:0]
        shared[i] = np.count_nonzero(here)
        texts.append(_cut(blocks, marks, here) if shared[i] and OPEN in marks else _kept(blocks, marks))
    lengths = [len(text) for text in texts]
    return pa.table([pages["page_id"], pages["url"], pa.array(texts, pa.string()), pa.array(lengths, pa.int64()), pa.array(shared)], ["page_id", "url", "text", "n_chars", "n_shared"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars, n_shared)`` for every page.

    ``n_shared`` counts the words of the whole page, menus and all, in runs that a good
    share of the host's pages have. Null and empty pages have an empty text, and pages
    without a valid address share one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    groups = F.least(F.sum(F.octet_length("html")) / GROUP_BYTES, F.count("*") / GROUP_PAGES).cast("int")
    large = known.groupBy("host").agg(groups.alias("groups")).where("groups > 1")
    dealt = known.join(F.broadcast(large), "host", "left").withColumn("groups", F.coalesce("groups", F.lit(1))).withColumn("part", F.expr("cast(pmod(xxhash64(page_id, url), groups) AS int)"))
    parsed = dealt.select("page_id", "url", "html", "host", "groups", "part").mapInArrow(
        _parse, "page_id long, url string, host string, groups int, part int, stream string, marks string, marked boolean"
    )
    keys = ["host", "marked", "part"]
    return parsed.groupBy(*keys).cogroup(boilerplate(parsed).groupBy(*keys)).applyInArrow(_check, "page_id long, url string, text string, n_chars long, n_shared long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, base, "pages"))
