"""The article text of web pages, without menus, notices and other boilerplate.

A page is cut into blocks by its markup.  Elements that never hold the article (menus,
footers, sidebars, forms, adverts, comments and the like) go; blocks inside an article or main
element stay.  Pages without such an element have loose blocks, and there the host's pages
decide: suffix arrays over the words that stand outside articles, on all pages of the host, give
every long run of words that different pages share.  A loose block mostly covered by such runs is
boilerplate, of which only unique runs stay.

Hosts with many pages are split into groups of bounded size, each with a suffix array of its
own.  The pages that hold a run are added up over all groups of the host, so it does not matter how
pages are grouped.  A repeated page_id is a page of its own in each row.  Null and empty html, and
pages without article text, give empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopcart.llm.tables import materialise, read_table
from hopcart.llm.wordhash import hash_words, mix

GROUP_PAGES = 200
REPEATED_WORDS = 5  # words of the shortest run that counts as repeated
SHARED_PAGES = 3

_BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2"
                    " h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
_NEVER = frozenset("aside dialog footer form head iframe menu nav".split())
_NEVER_INLINE = frozenset("button canvas noscript object script select style svg template textarea title".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A class or id that names boilerplate, alone or as part of a longer name such as "site-footer" or "ad-box";
# "has-sidebar" describes a page with a sidebar, and "notice-period" is about something else.
_PART = r"(?:ads?|advert\w*|banner|breadcrumbs?|cookies?|disclaimer|footer|masthead|menu|nav|navbar|navigation|newsletter|" \
        r"notice|pagination|popup|promo|share|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
_HOLDER = r"(?:[_-](?:area|bar|block|body|box|buttons?|container|content|form|inner|item|left|links?|list|right|section|slot|" \
          r"top|bottom|unit|wrap|wrapper|[0-9]+))*"
_HINTS = re.compile(rf"(?<!\bhas\s)(?<!\bwith\s)(?<!\S)(?!(?:has|with|no|without)[_-])(?:[^\W_]*[_-])*?{_PART}{_HOLDER}(?!\S)",
                    re.IGNORECASE)
# What readers add or the site recommends may hold article elements of its own.
_OTHERS = re.compile(r"(?<!\S)(?:[^\W_]*[_-])*?(?:comments?|related|respond)(?:[_-](?!open|closed)[^\W_]*)*(?!\S)", re.IGNORECASE)
_ROLES = frozenset("banner navigation complementary contentinfo search form dialog alert".split())
_SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects (text, whether it lies in an article element, whether an element around it looks like boilerplate)
    per block that may hold the article, and apart from these the text of menus, footers and the like."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, how its content is left out, is an article element
        self.count: Counter[str] = Counter()
        self.out = [0, 0, 0]  # open elements that keep, may leave out and surely leave out their content
        self.inside = self.around = 0  # open article elements, and doubtful elements around the outermost one
        self.unread = 0  # open elements whose content is no text for readers
        self.text: list[str] = []
        self.blocks: list[tuple[str, bool, bool]] = []
        self.left_out: list[str] = []

    def cut(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text and not (self.inside and self.out[1] > self.around):
            self.blocks.append((text, self.inside > 0, self.out[1] > 0))
        self.text.clear()

    def leaves_out(self, tag: str, named: dict[str, str | None]) -> int:
        """0 for an element that may hold the article, 2 for one that can't, and 1 if only its name or a form says so."""
        role = named.get("role")
        if tag in ("html", "body", "article", "main") or role in ("article", "main"):
            return 2 if "hidden" in named or (tag == "article" and self.inside == 0 and _OTHERS.search(
                named.get("class") or "")) else 0
        if tag in _NEVER_INLINE or "hidden" in named or named.get("aria-hidden") == "true":
            return 2
        if tag == "form" or role == "form":
            return 1
        if tag in _NEVER or role in _ROLES or (tag == "header" and not self.inside):
            return 2
        if tag in _BLOCKS:  # names of inline elements say how words look, not what they are
            names = f"{named.get('class') or ''} {named.get('id') or ''}"
            return 2 if _OTHERS.search(names) else int(bool(_HINTS.search(names)))
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag in _NEVER:
            self.cut()
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            return
        named = dict(attrs)
        leave = self.leaves_out(tag, named)
        article = tag in ("article", "main") or named.get("role") in ("article", "main")
        if article:
            self.cut()
            if not self.inside:
                self.around = self.out[1]
        self.open.append((tag, leave, article))
        self.count[tag] += 1
        self.out[leave] += 1
        self.unread += tag in _NEVER_INLINE
        self.inside += article

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS or tag in _NEVER:
            self.cut()
        if not self.count[tag]:
            return
        while True:  # elements left open end with the one that holds them
            name, leave, article = self.open.pop()
            self.count[name] -= 1
            if article or name in _BLOCKS or name in _NEVER:
                self.cut()
            self.out[leave] -= 1
            self.unread -= name in _NEVER_INLINE
            self.inside -= article
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.out[2]:
            self.text.append(data)
        elif not self.unread:
            self.left_out.append(data)


def split_page(html: str) -> tuple[list[str], list[str], str]:
    """A page's article blocks, or its loose blocks if it has no article element, and all text beside them."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    article = [text for text, inside, doubtful in parser.blocks if inside and not doubtful]
    # an article inside a form or a box with a misleading name is still the article
    article = article or [text for text, inside, _ in parser.blocks if inside]
    loose = [] if article else [text for text, _, doubtful in parser.blocks if not doubtful]
    beside = [text for text, inside, doubtful in parser.blocks if not inside and (article or doubtful)]
    return article, loose, " ".join([*beside, *parser.left_out])


def page_blocks(html: str) -> list[tuple[str, bool]]:
    """The blocks of a page that may be article text, and whether each surely is.

    Where a page has an article element, only the blocks inside one are returned.
    """
    article, loose, _ = split_page(html)
    return [(text, True) for text in article] or [(text, False) for text in loose]


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by doubling the length compared."""
    _, rank = np.unique(tokens, return_inverse=True)
    n, step = len(rank), 1
    while True:
        second = np.full(n, -1)
        second[: n - step] = rank[step:]
        order = np.lexsort((second, rank))
        change = (np.diff(rank[order]) != 0) | (np.diff(second[order]) != 0)
        rank[order] = np.r_[0, np.cumsum(change)]
        step *= 2
        if step >= n or change.all():
            return order


def run_starts(pages: np.ndarray, least: int = REPEATED_WORDS) -> np.ndarray:
    """Where a run of ``least`` words begins.  ``pages`` has the page of every word, page after page."""
    starts = np.arange(len(pages))
    return starts[starts + least <= np.searchsorted(pages, pages, "right")]


def run_hashes(words: np.ndarray, starts: np.ndarray, least: int = REPEATED_WORDS) -> np.ndarray:
    """One number for the ``least`` words from each start, the same on all pages."""
    hashed = np.zeros(len(starts), np.uint64)
    for k in range(least):
        hashed = mix(hashed + words[starts + k])
    return hashed.view(np.int64)


def runs_of_pages(words: np.ndarray, pages: np.ndarray, least: int = REPEATED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A start of every different run of ``least`` words, and the number of pages that hold the run."""
    order = suffix_array(words) if len(words) else np.zeros(0, np.int64)
    order = order[np.isin(order, run_starts(pages, least))]
    same = np.ones(max(len(order) - 1, 0), bool)
    for k in range(least):
        same &= words[order[1:] + k] == words[order[:-1] + k]
    first = np.flatnonzero(np.r_[np.ones(min(len(order), 1), bool), ~same])  # suffixes with equal first words are neighbours
    run = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(order)]))
    holders = np.unique(np.stack([run, pages[order]]), axis=1)[0]
    return order[first], np.bincount(holders, minlength=len(first))


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and the text it is in."""
    words, texts_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, hashed, rows in hash_words(pa.array(texts, pa.string())):
        words.append(hashed)
        texts_of.append(rows + first)
    return np.concatenate(words), np.concatenate(texts_of)


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [split_page(h.as_py()) for h in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("page_id"), batch.column("url"),
             pa.array(["\n\n".join(article) for article, _, _ in found], pa.string()),
             pa.array([loose for _, loose, _ in found], pa.list_(pa.string())),
             pa.array([beside for _, _, beside in found], pa.string())],
            ["row", "page_id", "url", "text", "blocks", "beside"])


def _count_runs(key: tuple, pages: pd.DataFrame) -> pd.DataFrame:
    """The runs of words outside articles in one group of a host's pages, and how many of the pages hold each."""
    texts = [text for loose, beside in zip(pages["blocks"], pages["beside"], strict=True) for text in (" ".join(loose), beside)]
    words, text_of = _hashed(texts)
    starts, holders = runs_of_pages(words, text_of // 2)
    # the group is named only where loose blocks will ask for it
    group = key[1] if any(len(loose) for loose in pages["blocks"]) else None
    return pd.DataFrame({"host": key[0], "group": pd.array([group] * len(starts), "Int64"),
                         "run": run_hashes(words, starts), "pages": holders})


def _drop_repeated(pages: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """One group of a host's pages: drops loose blocks that shared runs mostly cover, but for their unique runs."""
    blocks = [b for page in pages["blocks"] for b in page]
    page_of = np.repeat(np.arange(len(pages)), [len(b) for b in pages["blocks"]])
    words, block_of = _hashed(blocks)
    starts = run_starts(page_of[block_of])
    hits = starts[np.isin(run_hashes(words, starts), shared["run"].to_numpy(np.int64))]
    repeated = np.zeros(len(words), bool)
    for k in range(REPEATED_WORDS):
        repeated[hits + k] = True
    begins = np.searchsorted(block_of, np.arange(len(blocks) + 1))
    share = np.bincount(block_of, repeated, len(blocks)) / np.maximum(np.diff(begins), 1)
    kept = [[] for _ in range(len(pages))]
    for i, (block, page) in enumerate(zip(blocks, page_of, strict=True)):
        if share[i] >= 0.5:  # words are parted by single spaces here
            gone = repeated[begins[i]: begins[i + 1]]
            block = " ".join(w for w, g in zip(block.split(" "), gone, strict=True) if not g)
        if block:
            kept[page].append(block)
    return pd.DataFrame({"page_id": pages["page_id"], "url": pages["url"], "text": ["\n\n".join(k) for k in kept]})


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    typed = pages.select(F.monotonically_increasing_id().alias("row"), pages["page_id"].cast("bigint").alias("page_id"),
                         pages["url"].cast("string").alias("url"), F.coalesce(pages["html"], F.lit("")).alias("html"))
    parsed = materialise(typed.mapInArrow(
        _parse, "row bigint, page_id bigint, url string, text string, blocks array<string>, beside string"), "main-text")
    is_loose = F.size("blocks") > 0
    certain = parsed.where(~is_loose).select("page_id", "url", "text")

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    outside = parsed.drop("text").withColumn("host", host)
    sizes = outside.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP_PAGES).alias("groups"))
    dealt = outside.join(sizes, "host").withColumn("group", F.pmod(F.xxhash64("row"), F.col("groups"))).repartition(
        "host", "group")  # the groups of a host over many tasks
    runs = dealt.select("host", "group", "blocks", "beside").groupBy("host", "group").applyInPandas(
        _count_runs, "host string, group bigint, run bigint, pages bigint")
    shared = runs.groupBy("host", "run").agg(F.sum("pages").alias("pages"), F.collect_set("group").alias("groups")).where(
        F.col("pages") >= SHARED_PAGES).select("host", F.explode("groups").alias("group"), "run")
    unique = dealt.where(is_loose).select("host", "group", "page_id", "url", "blocks").groupBy("host", "group").cogroup(
        shared.groupBy("host", "group")).applyInPandas(_drop_repeated, "page_id bigint, url string, text string")
    return certain.unionByName(unique).withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the corpus."""
    return main_text(read_table(spark, root, "pages"))
