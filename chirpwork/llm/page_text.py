"""Main text of web pages, found with a style tree of each site."""

from __future__ import annotations

import re
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpwork.functions.common import ship_with_tasks
from chirpwork.llm.frames import few_rows
from chirpwork.sources.sinks import reliable_checkpoint

#: Elements that never hold main text, and those that say that they do.
ASIDE_TAGS = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe svg object dialog menu".split()
)
MAIN_TAGS = frozenset(["article", "main"])

HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

#: Elements that may say the same on many pages and still belong to what is around them.
ITEM_TAGS = HEADINGS | frozenset("li dt dd tr td th".split())

#: Words in names that can't be the subject of a section of the main text.
OUTSIDE_WORDS = (
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|breadcrumbs?|comments?|respond|repl(?:y|ies)"
    r"|discussion|share|sharing|social|related|subscribe|newsletter"
)
ASIDE_WORDS = rf"(?:{OUTSIDE_WORDS}|banner|notice|modal|menu|nav\w*|sidebar|widget|footer|masthead|contentinfo|complementary|search)"

#: What may stand before and after such a word in a name.
BEFORE_WORD = r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|user|reader|post|article|blog)[_-])?"
AFTER_WORD = (
    r"(?:[_-](?:bar|box|links?|list|posts|articles|stories|banner|area|form|slot|unit|section|container|wrap|wrapper|block|thread"
    r"|notice|message|popup|widget|buttons?|left|right|top|bottom))?"
)

#: Whole names in a class, id or role that mark an element as no part of the main text.
ASIDE_NAMES = re.compile(rf"{BEFORE_WORD}{ASIDE_WORDS}{AFTER_WORD}", re.IGNORECASE)
#: Those that mark it also around a heading.
OUTSIDE_NAMES = re.compile(rf"{BEFORE_WORD}(?:{OUTSIDE_WORDS}){AFTER_WORD}", re.IGNORECASE)
#: Those that mark a piece of a line.
INLINE_NAMES = re.compile(rf"(?:ads?|advert\w*|sponsor\w*|promo\w*|share|sharing){AFTER_WORD}", re.IGNORECASE)

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: An element of the first kind ends where one of the second kind starts.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

#: A head ends at the first text or element that can't stand in it.
HEAD_TAGS = frozenset("head title base link meta style script noscript template".split())

#: Elements nested deeper than this share the path of the last one above.
PATH_STEPS = 48

#: Characters of all weak paths together that are still sent whole to every executor.
BROADCAST_CHARS = 1 << 25

#: A branch goes if its importance is under this share of the site's most important branch.
LEAST_IMPORTANCE = 0.5

#: The same for a branch inside main text, unless a class of it contains one of the aside words.
LEAST_MAIN_IMPORTANCE = 0.1

#: Pages of a site from which its style tree says something.
LEAST_PAGES = 10

#: How much each further layout of an element shifts its importance from the layouts to what they hold.
LAYOUT_DECAY = 0.9


class PageBlocks(HTMLParser):
    """Splits a page into blocks of text, each with the path of elements around it.

    `blocks` has (path, aside, main, text); `layouts` has the kinds of children
    seen in each element; `boxes` has (path, first, end) of elements inside main
    text, with the range of their blocks.

    A name marks no heading, `main` or first `article` of a page, and nothing
    around the first `main` or `h1`.  Most names also mark nothing around the
    first `article` or, inside main text, a heading, since sections are often
    named after theirs; comments, adverts, related and share boxes go all the same.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [("", "", False, False, (), 0)]  # tag, path, aside, main, marks, first block
        self.boxes: list[tuple[str, int, int]] = []
        self.firsts: set[str] = set()
        self.marks: list[tuple[bool, bool]] = []  # for each element marked by its name: inside main text, never a section
        self.muted: list[str] = []  # open inline elements from a marked one on
        self.spared: set[int] = set()
        self.found: list[tuple[str, bool, bool, str, tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.blocks: list[tuple[str, bool, bool, str]] = []
        self.layouts: dict[str, list[str]] = {}

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, aside, main, marks, _ = self.stack[-1]
            self.found.append((path, aside, main, text, marks))
        self.parts = []

    def leave(self, depth: int) -> None:
        """End the elements from `depth` on."""
        for (_, _, _, inside, *_), (tag, path, *_, first) in zip(self.stack[depth - 1 :], self.stack[depth:]):
            if inside and tag not in ITEM_TAGS and first < len(self.found):
                self.boxes.append((path, first, len(self.found)))
        del self.stack[depth:]
        self.muted = []

    def end_head(self) -> None:
        if self.stack[-1][0] == "head":
            self.end_block()
            self.leave(len(self.stack) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS:
            self.end_head()
        if tag in INLINE_TAGS:
            if self.muted or any(INLINE_NAMES.fullmatch(n) for k, v in attrs if k in ("class", "id") for n in (v or "").split()):
                self.muted.append(tag)
            return
        if tag in VOID_TAGS:
            self.parts.append(" ")
            return
        self.end_block()
        while len(self.stack) > 1 and (self.stack[-1][0] == "p" or tag in ENDS_AT.get(self.stack[-1][0], ())):
            self.leave(len(self.stack) - 1)
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        _, parent, aside, main, marks, _ = self.stack[-1]
        kind = ".".join([tag, *sorted(named.get("class", "").split())])
        seen = self.layouts.setdefault(parent, [])
        if kind not in seen[-1:]:
            seen.append(kind)
        off = tag in ASIDE_TAGS or (tag == "header" and not main)
        first = tag in ("main", "article", "h1") and tag not in self.firsts
        if first:
            self.firsts.add(tag)
        if first or tag in HEADINGS:
            whole = first and tag != "article"
            self.spared.update(m for m in marks if whole or (first or self.marks[m][0]) and not self.marks[m][1])
        elif tag not in ("html", "body", "main") and (names := [n for v in named.values() for n in v.split() if ASIDE_NAMES.fullmatch(n)]):
            marks = (*marks, len(self.marks))
            self.marks.append((main, any(OUTSIDE_NAMES.fullmatch(n) for n in names)))
        path = f"{parent}/{kind}" if len(self.stack) <= PATH_STEPS else parent
        self.stack.append((tag, path, aside or off, main or tag in MAIN_TAGS, marks, len(self.found)))

    def handle_endtag(self, tag):
        if tag in self.muted:
            while self.muted.pop() != tag:
                pass
        if tag in INLINE_TAGS or tag in VOID_TAGS:
            return
        self.end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                self.leave(i)
                break

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.muted:
            self.parts.append(data)


def page_blocks(html: str) -> PageBlocks:
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    page.leave(1)
    page.blocks = [(path, aside or not page.spared.issuperset(marks), main, text) for path, aside, main, text, marks in page.found]
    return page


def site_of(url: str) -> Column:
    """The host in a url column: what lies between // and the next /, ? or #."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def _tree_rows(pages: DataFrame) -> DataFrame:
    """What each page adds to its site's tree: (site, page, path, kind, value).

    `value` is a hash of a block's text, of all text in a box or, for a layout,
    of the kinds of children of an element in order; `page` is one of the page.
    """

    def read(batches):
        for batch in few_rows(batches):
            rows = []
            for site, number, html in zip(*(c.to_pylist() for c in batch.columns)):
                page = page_blocks(html or "")
                texts = [(path, "text", text) for path, aside, _, text in page.blocks if not aside]
                layouts = [(path, "layout", " ".join(kinds)) for path, kinds in page.layouts.items()]
                # Sums of hashes give the text of nested boxes without reading it again for each.
                sums = [0, *accumulate(int.from_bytes(blake2b(b[3].encode("utf-8", "replace"), digest_size=8).digest()) for b in page.blocks)]
                boxes = [(path, "box", str(sums[end] - sums[first])) for path, first, end in page.boxes]
                rows += [(site, number, *row) for row in texts + layouts + boxes]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["site", "page", "path", "kind", "value"])

    read_rows = pages.select(site_of("url").alias("site"), F.xxhash64("html").alias("page"), "html").mapInArrow(
        read, "site string, page long, path string, kind string, value string"
    )
    return read_rows.select("site", "page", "path", "kind", F.xxhash64("value").alias("value"))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(site, branches): the paths of elements that carry little information on their site.

    The pages of a site are merged into one tree of element paths.  The content
    of a path is important if its texts differ from page to page: the entropy
    of the texts, as a share of the highest possible.  The layout of an element
    is important if its children differ in the same sense.  An element's
    importance joins its own layout with the content of all paths below it.
    The table is marked for broadcast if all its paths are short enough together.

    Inside main text, an element's importance is the entropy of its whole text.
    It goes only if nearly all pages repeat it, or many do and a class of it
    contains an aside word.  Copies of one page do not count as repeating.
    """
    copied = (F.col("kind") == "box") & (F.min("page") == F.max("page"))
    counts = _tree_rows(pages).groupBy("site", "path", "kind", "value").agg(F.when(copied, 1).otherwise(F.count(F.lit(1))).alias("n"))
    # Stored, since content and layouts are read apart and the pages would be parsed for each.
    spread = reliable_checkpoint(
        counts.groupBy("site", "path", "kind")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
        .withColumn("entropy", F.when(F.col("n") > 1, 1 - F.col("n_log_n") / (F.col("n") * F.log("n"))).otherwise(1.0))
    )
    content = spread.filter("kind = 'text'")
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))
    below = (
        content.select("site", F.explode(above).alias("path"), "n", "entropy")
        .groupBy("site", "path")
        .agg((F.sum(F.col("n") * F.col("entropy")) / F.sum("n")).alias("content"), F.sum("n").alias("n"))
    )
    own = spread.filter("kind = 'layout'").select("site", "path", "kinds", F.col("entropy").alias("layouts"))
    share = F.pow(F.lit(LAYOUT_DECAY), F.coalesce("kinds", F.lit(0)))
    branches = below.join(own, ["site", "path"], "left").select(
        "site", "path", "n", ((1 - share) * F.coalesce("layouts", F.lit(0.0)) + share * F.col("content")).alias("importance")
    )
    best = branches.groupBy("site").agg(F.max("importance").alias("best"))
    in_main = F.col("path").rlike(rf"/(?:{'|'.join(sorted(MAIN_TAGS))})(?:[./]|$)")
    hinted = F.element_at(F.split("path", "/"), -1).rlike(rf"(?i)[._-]{ASIDE_WORDS}(?:[._-]|$)")
    outside = branches.filter(~in_main).select("site", "path", "n", "importance", F.lit(LEAST_IMPORTANCE).alias("least"))
    inside = spread.filter("kind = 'box'").select(
        "site", "path", "n", "entropy", F.when(hinted, LEAST_IMPORTANCE).otherwise(LEAST_MAIN_IMPORTANCE).alias("least")
    )
    weak = outside.union(inside).join(best, "site").filter(
        (F.col("n") >= LEAST_PAGES) & (F.col("importance") < F.col("least") * F.col("best"))
    )
    stored = reliable_checkpoint(weak.select("site", "path").distinct())
    chars = stored.agg(F.sum(F.length("site") + F.length("path"))).first()[0] or 0
    by_site = stored.groupBy("site").agg(F.collect_list("path").alias("branches"))
    return F.broadcast(by_site) if chars <= BROADCAST_CHARS else by_site


def main_text(html: str, branches: set[str]) -> str:
    """The page's blocks without asides and unimportant branches, one per line."""
    lines, weak = [], {"": False}

    def goes(path: str) -> bool:
        """Whether the path or one above it is weak.  Main text goes only with a branch inside it."""
        if path not in weak:
            steps = [s.split(".")[0] for s in path.split("/")]
            starts = steps[-1] in MAIN_TAGS and MAIN_TAGS.isdisjoint(steps[:-1])
            weak[path] = not starts and (path in branches or goes(path.rpartition("/")[0]))
        return weak[path]

    for path, aside, _, text in page_blocks(html).blocks:
        if not aside and not (branches and goes(path)):
            lines.append(text)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page in `pages` (page_id, url, html).

    Menus, headers, footers, adverts and the like go by their element, class or
    role.  Other branches go if the site's style tree gives them little
    importance; in an `article` or `main` element, only those that the pages repeat.  White space
    in a block becomes one space, and blocks are joined by line breaks.

    A page without main text, or with NULL html, has an empty text.  Pages whose
    url is NULL or has no host are one site.  Repeated rows each get their row,
    and an empty table gives none.
    """
    branches = unimportant_branches(pages)
    joined = pages.select("page_id", "url", "html", site_of("url").alias("site")).join(branches, "site", "left")

    def read(batches):
        for batch in few_rows(batches):
            html, weak = batch.column("html").to_pylist(), batch.column("branches").to_pylist()
            texts = [main_text(h or "", set(b or ())) for h, b in zip(html, weak)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string())]
                + [pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return joined.mapInArrow(read, "page_id long, url string, text string, n_chars long")


ship_with_tasks(__name__)
