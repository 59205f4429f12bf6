"""Main text of web pages by site style trees.

All pages of a host are merged into one tree of styles: an element's style is the
path of tags and class names that leads to it.  A style's importance combines what
its own presentation says (an article, a menu, an advert ...) with the entropy of
its content over the host's pages, which is low for text that every page repeats.
A menu or an advert that its own style names is cut in any case.  Inside an article,
parts that say nothing themselves are cut if nearly all pages repeat them, and parts
whose class name may mean either are kept if their text differs from page to page.
Branches of low importance are cut from each page and the text of the rest remains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.runtime import stored
from salesmart.sources.tables import read_table

ROLE_WEIGHT = 0.6
LEAST_IMPORTANCE = 0.5
HOST_PARTS = 64
# Roles of a part of the main text that says nothing itself, and of one whose names may mean either.
INHERITED, DOUBTFUL = 2 / 3, 0.3

TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>|<[a-zA-Z/!?][^>]*\Z""", re.S
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
DIGITS = re.compile(r"\d+")
SPACE = re.compile(r"\s+")
WHOLE_PAGE = re.compile(r"/(?:html|body)(?:\.[^/]*)?$")

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
# An opening tag on the left ends an open element on the right.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
MAIN_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "footer", "aside", "form", "head", "button", "select", "dialog", "menu"} | RAW
# Words of class names, ids and roles that mark what is not the main text.
OTHER_NAMES = set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies dialog disqus footer form header login masthead menu modal nav navbar navigation newsletter notice"
    " notification pagination popup promo promotion related replies respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
# Those that also begin names of subjects, as in share-price, unless all other words name a part of the page.
DOUBTFUL_NAMES = set(
    "banner comment comments consent cookie cookies dialog form header menu navigation notice notification promotion related search share"
    " sharing social".split()
)
PART_NAMES = set(
    "area bar block box button buttons container count counter group icon icons inner item items label left link links list outer panel"
    " posts right row section slot title top bottom unit wrap wrapper".split()
)
MAIN_NAMES = {"article", "content", "main", "post", "entry", "story", "body", "text"}


def style_role(tag: str, names: str, within: float) -> float:
    """What an element's own style says: 1 for main text, 0 for anything else, ``within`` if it says nothing.

    Names that may mean either give DOUBTFUL.
    """
    if tag in MAIN_TAGS:
        return 1.0
    if tag in OTHER_TAGS or (tag == "header" and within < INHERITED):
        return 0.0
    if tag in ("html", "body"):
        return within
    doubtful = False
    for name in names.lower().split():
        words = set(re.split(r"[-_]+", name))
        if words & OTHER_NAMES and not words & MAIN_NAMES and not words & {"has", "with", "no"}:
            subject = {word for word in words - OTHER_NAMES - PART_NAMES if not re.search(r"\d", word)}
            if not subject or not words & OTHER_NAMES <= DOUBTFUL_NAMES:
                return 0.0
            doubtful = True
        if words & MAIN_NAMES and words <= MAIN_NAMES | {"page", "blog", "news"}:
            within = 1.0
    return DOUBTFUL if doubtful else within


def style_name(tag: str, attributes: str, role: float) -> str:
    """An element's part of the path: pages that number their elements or give them ids of their own share it."""
    names = [(kind.lower(), "".join(value)) for kind, *value in NAMES.findall(attributes)]
    shared = DIGITS.sub("0", " ".join(value for kind, value in names if kind != "id"))
    return f"{tag}.{shared}~{role:.1f}" if names else tag


def blocks(html: str) -> Iterator[tuple[tuple[tuple[str, float], ...], str]]:
    """The page's text blocks in order, each with the styles and roles of the elements around it."""
    stack: list[tuple[str, str, float, float]] = []
    text: list[str] = []
    at, raw = 0, ""

    def flush() -> Iterator[tuple[tuple[tuple[str, float], ...], str]]:
        block = SPACE.sub(" ", unescape("".join(text))).strip()
        text.clear()
        if block:
            yield tuple((path, role) for _, path, role, _ in stack) or (("", 0.5),), block

    for token in TOKEN.finditer(html):
        end, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if raw:
            if end and tag == raw:
                raw, at = "", token.end()
            continue
        text.append(html[at : token.start()])
        at = token.end()
        if not tag:
            continue
        names = " ".join("".join(value) for _, *value in NAMES.findall(attributes)) if attributes else ""
        if tag in RAW:
            if not end and not attributes.endswith("/"):
                raw = tag
        elif tag in VOID:
            text.append(" ")
            if tag == "hr":
                yield from flush()
        elif tag in INLINE and (end or not names or style_role(tag, names, 0.5) > 0):
            if end and stack and stack[-1][0] == tag:  # an inline element that its style sets apart
                yield from flush()
                stack.pop()
        elif end:
            yield from flush()
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        else:
            yield from flush()
            ended = ENDS.get(tag, set()) | (set() if tag in INLINE else {"p"})
            while stack and stack[-1][0] in ended:
                stack.pop()
            path, within = (stack[-1][1], stack[-1][3]) if stack else ("", 0.5)
            role = style_role(tag, names, within)
            stack.append((tag, f"{path}/{style_name(tag, attributes, role)}", role, within if role == DOUBTFUL else min(role, INHERITED)))
    if not raw:
        text.append(html[at:])
        yield from flush()


def style_contents(html: str) -> dict[str, tuple[float, int, int | None]]:
    """Role and content digest of every style on a page, and the digest of the main text around it, if any.

    What holds main text is as important as that text, and the page as a whole always
    is.  Branches that their own style rules out do not count.
    """
    found: dict[str, tuple[float, int, str]] = {}
    for styles, text in blocks(html):
        if any(role == 0 for _, role in styles):
            continue
        data = text.encode("utf-8", "surrogatepass")
        around = ""
        for path, own in styles:
            before, digest, _ = found.get(path, (0.0, 0, ""))
            role = own
            if WHOLE_PAGE.search(path):
                role = 1.0
            elif role != DOUBTFUL:
                role = max(role, before, styles[-1][1])
            found[path] = (role, crc32(data, digest), around)
            around = path if own == 1 else around
    return {path: (role, digest, found[around][1] if around else None) for path, (role, digest, around) in found.items()}


def main_text(html: str, cut: set[str]) -> str:
    """The page's main blocks outside the branches in ``cut``, joined by blank lines."""
    return "\n\n".join(text for styles, text in blocks(html) if not any(role == 0 or path in cut for path, role in styles))


def unimportant_styles(pages: DataFrame) -> DataFrame:
    """Per host, the styles to cut for what they repeat: ``host`` and an array ``cut``.

    A style's importance is ROLE_WEIGHT times its role plus the rest times the
    entropy of its content over the host's pages, relative to the highest possible
    one.  Inside the main text, copies of that text count as one page, so an article that
    a host shows on several pages is not taken for a repeated part.  With only one page,
    the entropy counts as 1.
    """

    def styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (host, path, role, digest, around)
                for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True)
                for path, (role, digest, around) in style_contents(html).items()
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            names = ["host", "style", "role", "digest", "around"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    seen = pages.select("host", "html").mapInArrow(styles, "host string, style string, role double, digest long, around long")
    within = F.countDistinct("around")
    times = F.when(within > 0, within).otherwise(F.count("*"))
    contents = seen.groupBy("host", "style", "digest").agg(times.alias("n"), F.max("role").alias("role"))
    n, total = F.col("n"), F.col("total")
    # Entropy is log(total) - sum(n log n) / total for contents that occur n times each.
    tree = contents.groupBy("host", "style").agg(
        F.max("role").alias("role"), F.sum("n").alias("total"), F.sum(n * F.log(n)).alias("repeated")
    )
    entropy = F.when(total > 1, 1 - F.col("repeated") / total / F.log(total)).otherwise(1.0)
    importance = ROLE_WEIGHT * F.col("role") + (1 - ROLE_WEIGHT) * entropy
    return tree.where(importance < LEAST_IMPORTANCE).groupBy("host").agg(F.collect_set("style").alias("cut"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length; ``html`` is dropped.

    A null page counts as empty and gives an empty text.  Pages without a URL, or
    with one that has no host, form one site.  Repeated rows each get a result.  Other
    columns stay, whatever their names; those named ``text`` or ``n_chars`` are replaced.
    """
    others = [F.col(f"`{name}`") for name in pages.columns if name not in (html, "text", "n_chars")]
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    sited = pages.select(F.struct(*others).alias("page"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    @F.arrow_udf("string")
    def text(html: pa.Array, cut: pa.Array) -> pa.Array:
        return pa.array([main_text(h, set(c or ())) for h, c in zip(html.to_pylist(), cut.to_pylist(), strict=True)], pa.string())

    # Spark knows the stored table's size and sends it to all tasks if it is small. If it is not, each host's
    # pages are dealt over many tasks.
    cut = stored(pages.sparkSession, unimportant_styles(sited), "styles")
    cut = cut.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    dealt = sited.withColumn("part", F.pmod(F.xxhash64("html"), F.lit(HOST_PARTS)).cast("int"))
    found = dealt.join(cut, ["host", "part"], "left").select("page", text("html", "cut").alias("text"))
    return found.select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
