"""Main text of web pages: what a site repeats goes, and so does what is no article by its markup.

A site's template shows in many of its pages. Every element outside the article is hashed
with all it contains, Spark counts with how many different texts each occurs on its host, and
elements found with several are removed there. Copies of one text count once, so they don't make
its own paragraphs a template. The article itself is never removed for repeating: two pages
may quote the same passage. What stands beside an article in ``<main>`` belongs to the text
unless the site repeats it. Menus, footers, forms, adverts, notices and comments that differ
from page to page are known by their element names, roles and class names.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from html import unescape
from itertools import accumulate, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.words import blocks
from skyledger.sources.workspace import shared_dir

#: An element is a template if it occurs on at least so many of a host's pages that differ in text.
LEAST_PAGES = 5
#: Up to so many template hashes (8 bytes each) in all are sent to every task; beyond, pages are shuffled.
BROADCAST_HASHES = 1_000_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|textarea|title|iframe|template|select|svg|math|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_DROPPED = frozenset("nav footer aside button dialog head menu fieldset".split())
_MAIN = frozenset(["article", "main"])
_ROLES = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert)\b", re.I)
_NAMED = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BOILERPLATE = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|reply|replies|share|sharing|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?=$|\s|[_-])",
    re.I,
)


def _boilerplate(rest: str) -> bool:
    return bool(rest and _BOILERPLATE.search(" ".join(a or b or c for a, b, c in _NAMED.findall(rest))))


def _within(place: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    return any(a <= place[0] and place[1] <= b for a, b in others)


class Page:
    """A page's text pieces and elements, by their places in the source."""

    def __init__(self, html: str):
        self.html = html
        self.pieces: list[tuple[int, str]] = []
        self.elements: list[tuple[str, str, int, int]] = []
        open_: list[tuple[str, str, int]] = []
        at = 0

        def close(to: int, end: int) -> None:
            while len(open_) > to:
                name, rest, start = open_.pop()
                self.elements.append((name, rest, start, end))

        for m in _MARKUP.finditer(html):
            if m.start() > at:
                self.pieces.append((at, html[at : m.start()]))
            at = m.end()
            name = (m["name"] or "").lower()
            if not name or name not in _INLINE:
                if name or m["raw"]:
                    self.pieces.append((m.start(), " "))
            if not name or name in _VOID:
                continue
            if m["end"]:
                for i in range(len(open_) - 1, -1, -1):
                    if open_[i][0] == name:
                        close(i, m.end())
                        break
                continue
            if name not in _INLINE:  # an open paragraph ends where the next block begins
                i = len(open_) - 1
                while i >= 0 and open_[i][0] in _INLINE:
                    i -= 1
                if i >= 0 and (open_[i][0] == "p" or open_[i][0] == name == "li"):
                    close(i, m.start())
            open_.append((name, m["rest"], m.start()))
        if at < len(html):
            self.pieces.append((at, html[at:]))
        close(0, len(html))

    def _letters(self, out: list[tuple[int, int]]) -> Callable[[int, int], int]:
        """Counts the text's characters between two places, without spaces and what lies in ``out``."""
        keep = bytearray(b"\1") * (len(self.html) + 1)
        for a, b in out:
            keep[a:b] = bytes(b - a)
        places = [at for at, _ in self.pieces]
        sums = [0, *accumulate(len("".join(s.split())) if keep[at] else 0 for at, s in self.pieces)]
        return lambda a, b: sums[bisect_left(places, b)] - sums[bisect_left(places, a)]

    def regions(self) -> tuple[list[tuple[int, int]], list[tuple[int, int]], list[tuple[int, int]]]:
        """The article's places (none if the page marks no article), its wrappers, and what the markup rules out.

        Forms and elements with a telling class name are ruled out, but either may wrap the
        whole page. So where no article stands free of them, a wrapped one counts if only forms
        hold it, or if it is longer than all the text outside them.
        """
        marked, out, loose, forms = [], [], [], set()
        for name, rest, start, end in self.elements:
            if name in ("html", "body"):
                continue
            if name in _MAIN:
                marked.append((start, end))
            if name in _DROPPED or name != "main" and _ROLES.search(rest):
                out.append((start, end))
            elif name == "form" or name != "main" and _boilerplate(rest):
                loose.append((start, end))
                if name == "form":
                    forms.add((start, end))
        articles = {(a, b) for name, _, a, b in self.elements if name == "article"}
        marked = [m for m in marked if not _within(m, out)]
        wrappers: list[tuple[int, int]] = []
        while True:
            main = [m for m in marked if not _within(m, loose)]
            if len(main) == len(marked) or not articles.isdisjoint(main):
                break
            long = self._letters(out)
            around = {m: [w for w in loose if _within(m, [w])] for m in marked if m not in main}
            best = min(around, key=lambda m: (len(around[m]), -long(*m)))
            if not forms.issuperset(around[best]):
                free = self._letters(out + loose)
                if long(*best) <= sum(free(*m) for m in main or [(0, len(self.html) + 1)]):
                    break
            wrappers += around[best]
            loose = [w for w in loose if w not in around[best]]
        headers = [(a, b) for n, _, a, b in self.elements if n == "header" and not any(x <= a < y for x, y in main)]
        return main, wrappers, out + loose + headers

    def repeated_parts(self) -> list[tuple[int, int, int]]:
        """(hash, start, end) of every block element that neither lies in the article nor holds it.

        A ``<main>`` is the article only if no other part of it is marked as one.
        """
        main, _, _ = self.regions()
        wide = {(a, b) for name, _, a, b in self.elements if name == "main"}
        main = [(a, b) for a, b in main if (a, b) not in wide or not any(a < x and y < b for x, y in main)]
        return [
            (crc32((part := self.html[a:b].encode())) << 31 ^ len(part), a, b)
            for name, _, a, b in self.elements
            if name not in _INLINE | {"html", "body", "head"} and not any(a < y and x < b for x, y in main)
        ]

    def text(self, repeated: Iterable[tuple[int, int]] = ()) -> str:
        """The main text without the ``repeated`` places, white space made single and character references decoded."""
        main, wrappers, out = self.regions()
        # Text outside the wrappers of the only article stays, as on a page that marks none.
        keep = bytearray([all(_within(m, wrappers) for m in main)]) * (len(self.html) + 1)
        for a, end, kept in sorted([(a, -b, 0) for a, b in wrappers] + [(a, -b, 1) for a, b in main]):
            keep[a:-end] = bytes([kept]) * (-end - a)
        for a, b in [*out, *repeated]:
            keep[a:b] = bytes(b - a)
        kept = "".join(unescape(s) if "&" in s else s for at, s in self.pieces if keep[at])
        return " ".join(kept.split())


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (page, host, html): each page's elements, hashed with their host, and the hash of its text."""
    for batch in batches:
        for at, pages in blocks(batch.column(2)):
            rows = []
            hosts = batch.column(1).slice(at, len(pages)).to_pylist()
            for key, host, html in zip(batch.column(0).slice(at, len(pages)).to_pylist(), hosts, pages.to_pylist()):
                page, site = Page(html), _hash(host)
                text = _hash(page.text())
                rows += [(key, h ^ site, text) for h in {h for h, _, _ in page.repeated_parts()}]
            columns = zip(*rows) if rows else [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["page", "part", "text"])


def _extract(templates: np.ndarray | None):
    """Texts of (page_id, url, host, html); without ``templates`` a fifth column has each page's own. Both are sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at, pages in blocks(batch.column(3)):
                hosts = batch.column(2).slice(at, len(pages)).to_pylist()
                known = repeat(templates) if templates is not None else batch.column(4).slice(at, len(pages)).to_pylist()
                for host, html, hashes in zip(hosts, pages.to_pylist(), known):
                    page, repeated = Page(html), []
                    if hashes is not None and len(hashes):
                        parts, hashes, site = page.repeated_parts(), np.asarray(hashes, np.int64), _hash(host)
                        keys = np.array([h ^ site for h, _, _ in parts], np.int64)
                        same = hashes[np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)] == keys
                        repeated = [parts[i][1:] for i in np.flatnonzero(same)]
                    texts.append(page.text(repeated))
            yield batch.select([0, 1]).append_column("text", pa.array(texts, pa.string()))

    return run


def site_templates(parts: DataFrame) -> DataFrame:
    """``part``: elements that occur with at least ``LEAST_PAGES`` different texts of their host.

    ``parts`` has ``part``, hashed with the host, and the ``text`` hash of a page that holds it.
    """
    counts = parts.select("part", "text").distinct().groupBy("part").count()
    return counts.where(F.col("count") >= LEAST_PAGES).select("part")


def extract_text(pages: DataFrame) -> DataFrame:
    """Each page's ``page_id``, ``url``, main ``text`` and ``n_chars``.

    ``pages`` has those two columns and ``html``. Null, empty or text-free pages have an empty
    text. Pages without a host in their ``url`` count as one site. If a page marks no article,
    all its body counts but for what the site repeats and what the markup rules out.
    """
    shared_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][\w+.\-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))
    keyed = pages.withColumn("page", F.xxhash64("host", "html"))
    parts = keyed.select("page", "host", "html").mapInArrow(_hash_parts, "page long, part long, text long")
    found = site_templates(parts).checkpoint()
    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    if found.count() <= BROADCAST_HASHES:
        templates = np.sort(found.toArrow().column("part").to_numpy())
        texts = pages.mapInArrow(_extract(templates), schema)
    else:
        own = parts.join(found, "part").groupBy("page").agg(F.sort_array(F.collect_set("part")).alias("templates"))
        joined = keyed.join(own, "page", "left").select("page_id", "url", "host", "html", "templates")
        texts = joined.mapInArrow(_extract(None), schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def run_extract_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
