"""Main text of web pages by deducing each site's template.

The pages of a site are made from one template. Its elements occur in every page
alike, while what is filled in varies. An element's *occurrence vector* holds how
often it occurs in each page of the site; elements with the same vector form an
equivalence class. A class of several elements that occur once in most pages is part
of the template; an element that shares its vector with no other one belongs to what
is filled in, however often it occurs. Since elements are named by their path, the
classes nest. What varies between pages stands in the slots of the template.

The article is the slot with nearly all of that text, or an ``article`` element with
most of it, together with a headline that stands before it. A smaller slot beside it
is a box, whatever its name. Text whose elements say that it is something else (a
menu, a footer, an advert, reader comments) doesn't count.

A vector is never built: a sum over pages of page hash times count stands for it,
so a site with any number of pages is one row for each element.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import tables
from rxledger.llm.words import parts
from rxledger.operators.sizing import broadcast_if_small

#: Share of a site's pages that an element of the template is in.
MOST_PAGES = 0.5
#: Elements that a class of the template has.
LEAST_CLASS = 2
#: Share of the text that varies which makes a slot the article, and an ``article`` element.
MOST_TEXT, ARTICLE_TEXT = 0.8, 0.5

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements whose content isn't text of the page.
_UNREAD = frozenset("script style noscript template iframe svg canvas object title textarea select".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside of a line of text.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements and names that aren't part of an article.
_ASIDE = frozenset("nav header footer aside button menu dialog head".split())
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|replies|search|share|sharing|sidebar|social|"
    r"sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Paragraphs and the like at the end of a path: they belong to the slot around them.
_IN_SLOT = r"(/(p|h[1-6]|li|dt|dd|blockquote|pre|figcaption|thead|tbody|tr|td|th)(\.[^/]*)?|/(ul|ol|dl|table|figure))+$"
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def _wrappers(found: list[tuple[str, tuple[int, ...], str]]) -> set[int]:
    """Elements that are named like a side part but surround the page itself: they hold
    most of its text, and its headline or all that isn't in other side parts."""
    held: Counter = Counter()
    headed = set()
    for path, sides, text in found:
        for side in sides:
            held[side] += len(text)
        if path.rpartition("/")[2].partition(".")[0] == "h1":
            headed.update(sides)
    half = sum(len(text) for *_, text in found) / 2
    out: set[int] = set()
    for side in sorted(s for s, n in held.items() if s and n > half):  # from the outside in
        if side in headed or not any(out.issuperset(sides) for _, sides, _ in found):
            out.add(side)
    return out


def blocks(page: str) -> tuple[list[tuple[str, bool, str]], Counter]:
    """(path, aside, text) of each block of text in page order, and how often each
    element path occurs. The path names the elements around a block; ``aside`` says
    that one of them isn't part of an article."""
    opened: Counter = Counter()
    out: list[tuple[str, tuple[int, ...], str]] = []
    # name, path, and the side parts around: 0, or a number if it may be a wrapper
    stack: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]
    text: list[str] = []
    at = 0

    def end_block() -> None:
        if text and (joined := " ".join(html.unescape("".join(text)).split())):
            out.append((stack[-1][1], stack[-1][2], joined))
        text.clear()

    while m := _TAG.search(page, at):
        text.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if name in _INLINE:
            continue
        end_block()
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name in _UNREAD and not m[3].endswith("/"):
            close = re.compile(f"</{re.escape(name)}\\s*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in _VOID and not m[3].endswith("/"):
            if name in _ENDS_P and stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
                del stack[-1]
            names = " ".join(sorted({w for g in _NAMED.findall(m[3]) for x in g for w in x.split()}))
            sides = stack[-1][2]
            if name == "header" and any(around[0] == "article" for around in stack):
                pass  # an article's own header holds its headline
            elif name in _ASIDE:
                sides += (0,)
            elif name == "form" or names and _ASIDE_NAME.search(names):
                sides += (m.end(),)
            stack.append((name, f"{stack[-1][1]}/{name}" + f".{names}" * bool(names), sides))
            opened[stack[-1][1]] += 1
    text.append(page[at:])
    end_block()
    wrappers = _wrappers(out)
    return [(path, not wrappers.issuperset(sides), joined) for path, sides, joined in out], opened


def _above(path: str) -> Iterator[str]:
    """The path itself and those of the elements around it."""
    while path:
        yield path
        path = path.rpartition("/")[0]


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each element path and batch and site: pages, the vector's stand-in, and
    of the text in the element itself the least and greatest hash, pages and length."""
    for batch in batches:
        for part in parts(batch, "html"):
            seen: dict[tuple[str, str], list[int]] = {}
            for site, page in zip(part["site"].to_pylist(), part["html"].fill_null("").to_pylist(), strict=True):
                mark = crc32(page.encode())
                found, times = blocks(page)
                own: dict[str, int] = {}
                size: Counter = Counter()
                for path, aside, text in found:
                    if not aside:
                        own[path] = crc32(text.encode(), own.get(path, 0))
                        size[path] += len(text)
                for p in {p for path in own for p in _above(path)}:
                    row = seen.setdefault((site, p), [0, 0, 0, None, None, 0, 0])
                    for i, v in enumerate((1, times[p] == 1, mark * times[p])):
                        row[i] += v
                    if p in own:
                        row[3:] = min(own[p], row[3] or own[p]), max(own[p], row[4] or 0), row[5] + 1, row[6] + size[p]
            keys, values = list(seen), list(seen.values())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k[0] for k in keys], pa.string()),
                    pa.array([k[1] for k in keys], pa.string()),
                    *(pa.array([v[i] for v in values], pa.int64()) for i in range(7)),
                ],
                ["site", "path", "pages", "once", "vector", "least", "greatest", "filled", "chars"],
            )


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "html"):
            texts = []
            columns = (part[c].to_pylist() for c in ("html", "article", "headline"))
            for page, article, headline in zip(*columns, strict=True):
                found = [(path, text) for path, aside, text in blocks(page or "")[0] if not aside]
                inside = [i for i, (path, _) in enumerate(found) if article and f"{path}/".startswith(f"{article}/")]
                if inside:
                    before = [i for i in range(inside[0]) if found[i][0] == headline]
                    found = found[before[0] if before else inside[0] : inside[-1] + 1]
                texts.append(" ".join(text for _, text in found))
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _around(path: Column) -> Column:
    """The paths of the elements around an element, and its own."""
    names = F.split(path, "/")
    return F.transform(F.sequence(F.lit(2), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))


def templates(pages: DataFrame) -> DataFrame:
    """``site``, ``article``, the path of the element that holds the article, and
    ``headline``, that of a headline outside of it. ``pages``: ``site`` and ``html``."""
    schema = "site string, path string, pages long, once long, vector long, least long, greatest long, filled long, chars long"
    found = pages.mapInArrow(_occurrences, schema).groupBy("site", "path")
    sums = (F.sum(c).alias(c) for c in ("pages", "once", "vector", "filled", "chars"))
    found = tables.saved(found.agg(*sums, F.min("least").alias("least"), F.max("greatest").alias("greatest")), "elements")
    varied = found.where((F.col("filled") == 1) | (F.col("least") < F.col("greatest"))).select("site", "path", "chars")

    classes = found.groupBy("site", "vector").agg(F.count("*").alias("members"))
    whole = found.groupBy("site").agg(F.max("pages").alias("all_pages")).join(varied.groupBy("site").agg(F.sum("chars").alias("all_chars")), "site")
    held = varied.select("site", "chars", F.explode(_around(F.col("path"))).alias("path")).groupBy("site", "path").agg(F.sum("chars").alias("held"))
    template = found.join(classes, ["site", "vector"]).join(whole, "site").join(held, ["site", "path"])
    template = template.where(f"members >= {LEAST_CLASS} and once >= {MOST_PAGES} * all_pages")

    # paragraphs beside a slot belong with it: then the element around both is the slot
    loose = varied.where(~F.col("path").rlike(r"/h[1-6](\.[^/]*)?$")).select("site", F.regexp_replace("path", _IN_SLOT, "").alias("outer")).distinct()
    outer = template.select("site", "path", F.explode(_around(F.col("path"))).alias("outer")).where("outer != path")
    parts_of_slots = outer.join(loose, ["site", "outer"]).select("site", "path").distinct()

    named = F.col("path").rlike(r"/article(\.[^/]*)?$")
    slot = ~F.col("path").rlike(_IN_SLOT) & (F.col("held") >= MOST_TEXT * F.col("all_chars")) & (F.col("pages") > 1)
    slots = template.join(parts_of_slots.withColumn("part", F.lit(True)), ["site", "path"], "left")
    is_article = named & (F.col("held") >= ARTICLE_TEXT * F.col("all_chars"))
    slots = slots.where(is_article | (slot & F.col("part").isNull()) | (F.col("held") == F.col("all_chars")))
    best = slots.groupBy("site").agg(F.max(F.struct(is_article.alias("named"), F.length("path").alias("depth"), "path")).alias("best"))
    headlines = varied.where(F.col("path").rlike(r"/h1(\.[^/]*)?$")).groupBy("site").agg(F.max_by("path", F.struct("chars", "path")).alias("headline"))
    return best.join(headlines, "site", "left").select("site", F.col("best.path").alias("article"), "headline")


def main_text(pages: DataFrame) -> DataFrame:
    """The article of each page.

    Args:
        pages: ``page_id``, ``url`` and ``html`` (null: empty). The site is the host
            of the url; pages without one form a site.

    Returns:
        ``page_id``, ``url``, ``text`` (blocks joined by a space, empty if there is
        none) and ``n_chars`` for each row. A page that lacks its site's article
        element gives all text outside of menus and the like.
    """
    runtime.ensure_package_on_executors(pages.sparkSession)
    site = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", site.alias("site"))
    known = broadcast_if_small(tables.saved(templates(pages.select("site", "html")), "templates"))
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    texts = pages.join(known, "site", "left").select("page_id", "url", "html", "article", "headline").mapInArrow(_main_text, schema)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return main_text(tables.read(spark, tables_dir, "pages"))
