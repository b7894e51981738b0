"""Main text of web pages from the container that most pages of a host keep it in."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import written
from eventlens.llm.url_filter import split_url
from eventlens.session import ship_code

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Their content is never text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "iframe", "svg", "object"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "aside", "nav", "header", "footer", "form", "table", "td", "ul", "ol", "dl", "figure", "details", "dialog"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Blocks that count as containers only if their names mark them as beside the article.
MARKED = {"p", "li", "dt", "dd", "blockquote", "pre", "tr", "address"}
#: They may stand in a paragraph; any other block ends it.
IN_PARAGRAPH = {"area", "audio", "br", "canvas", "embed", "img", "input", "map", "picture", "source", "svg", "track", "video"}
#: What an item or table cell ends when it begins, unless a list or table in between holds both.
ENDS = {"td": {"td"}, "th": {"td"}, "tr": {"td", "tr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
LISTS = {"table", "ul", "ol", "dl"}
#: Containers nested deeper than this have the path of the one at this depth.
DEPTH = 100
ASIDE = {"nav", "aside", "footer", "form", "dialog", "head"}
#: Words in a class, id or role that mark what stands beside an article.
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
    "related", "replies", "responses", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Those that name what readers wrote, which may well be longer than the article.
REPLY_WORDS = {"comment", "comments", "disqus", "replies", "responses"}
#: A name with one of these ("no-sidebar", "content-with-sidebar") tells how a page is laid out, not what a container is.
LAYOUT_WORDS = {"has", "no", "not", "with", "without"}
#: A path through an article or main element, and the length from which a block is prose rather than a label or link.
IN_ARTICLE, PROSE = r"/(article|main)(\.|/|$)", 40


def aside_words(names: str) -> set[str]:
    """The words of class names, ids and roles that mark a container as beside the article."""
    each = (set(re.split(r"[^a-z]+", name)) for name in names.split())
    return {word for words in each if not words & LAYOUT_WORDS for word in words & ASIDE_WORDS}


def beside_article(containers: list[tuple[int, str, bool, set[str]]], lengths: list[int]) -> list[bool]:
    """Which containers (parent, tag, surely beside, aside words), parents first, stand beside the article.

    Words don't count on what must hold the article: the page's body and main
    element, an article, what holds the longest of these, and what holds most
    of the page's text.  Replies stay beside however long they are.
    """
    lengths = list(lengths)
    for i in range(len(containers) - 1, 0, -1):
        lengths[containers[i][0]] += lengths[i]
    holders = {0}
    for kind in ("article", "main"):
        own = [i for i, (_, tag, _, words) in enumerate(containers) if tag == kind and not words & REPLY_WORDS]
        at = max(own, key=lambda i: lengths[i], default=0)
        while at:
            holders.add(at)
            at = containers[at][0]
    beside = [False]
    for i, (parent, tag, surely, words) in enumerate(containers[1:], 1):
        holds = i in holders or tag in ("html", "body", "main") or not words & REPLY_WORDS and (tag == "article" or 2 * lengths[i] > lengths[0])
        beside.append(beside[parent] or surely or bool(words) and not holds)
    return beside


def page_blocks(page: str | None) -> list[tuple[str, bool, str]]:
    """(container path, whether it stands beside the article, text) of each block of text, in page order.

    A path names the tags and classes from the page down, without digits.
    Unclosed and wrongly nested inline tags don't matter: only containers are
    tracked, and a closing tag closes what was opened inside it.
    """
    page = page or ""
    blocks: list[tuple[int, str, str]] = []
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]  # tag, path, number, whether in an article
    containers: list[tuple[int, str, bool, set[str]]] = [(0, "", False, set())]
    lengths = [0]
    parts: list[str] = []
    at = 0

    def close_block():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((stack[-1][2], stack[-1][1], text))
            lengths[stack[-1][2]] += len(text)
        parts.clear()

    while found := TAG.search(page, at):
        parts.append(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        close_block()
        holder = tag in CONTAINERS or tag == "head"
        if closing:
            if holder:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                if depth:
                    del stack[depth:]
            elif stack[-1][0] == tag:
                stack.pop()
            continue
        if stack[-1][0] == "p" and tag not in IN_PARAGRAPH:
            stack.pop()
        if tag in ENDS:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] in ENDS[tag] or stack[i][0] in LISTS), 0)
            if stack[depth][0] in ENDS[tag]:
                del stack[depth:]
        empty = attributes.endswith("/")
        if tag in RAW:
            end = None if empty and tag == "svg" else re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else at if empty else len(page)
        elif (holder or tag in MARKED) and not empty:
            names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes)).lower()
            marks = aside_words(names)
            _, path, parent, inside = stack[-1]
            if holder and len(stack) <= DEPTH:
                path = f"{path}/{'.'.join([tag, *sorted(set(re.split(r'[^a-z]+', names)) - {''})])}"
            if holder or marks:
                containers.append((parent, tag, tag in ASIDE or (tag == "header" and not inside), marks))
                lengths.append(0)
                stack.append((tag, path, len(containers) - 1, inside or tag == "article"))
    parts.append(page[at:])
    close_block()
    beside = beside_article(containers, lengths)
    return [(path, beside[i], text) for i, path, text in blocks]


def widened(path: str, blocks: list[tuple[str, bool, str]]) -> str:
    """The container around ``path`` that holds the whole article, on a page that doesn't mark it with an element.

    A parent that adds text is taken.  The page itself, and what lies beyond a
    parent that adds nothing, often have stray labels, so they must add prose.
    """
    texts = [(p, text) for p, beside, text in blocks if not beside and not re.search(IN_ARTICLE, p)]
    at, near = path, True
    while at:
        at = at.rpartition("/")[0]
        added = [text for p, text in texts if f"{p}/".startswith(f"{at}/") and not f"{p}/".startswith(f"{path}/")]
        near = near and bool(added) and at.rpartition("/")[2].split(".")[0] not in ("", "html", "body")
        if near or any(len(text) >= PROSE for text in added):
            path = at
    return path


def best_container(blocks: list[tuple[str, bool, str]]) -> tuple[str | None, int]:
    """The path with most text, widened to the whole article, and its score; an article or main element stands for all within it."""
    score: dict[str, int] = defaultdict(int)
    for path, beside, text in blocks:
        if beside:
            continue
        steps = path.split("/")
        whole = [i for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")]
        if whole:
            score["/".join(steps[:whole[-1] + 1])] += 2 * len(text)
        else:
            score[path] += 2 * len(text)
            score["/".join(steps[:-1])] += len(text)
    path, n = max(((path, n) for path, n in score.items()), key=lambda s: (s[1], s[0]), default=(None, 0))
    return path if path is None or re.search(IN_ARTICLE, path) else widened(path, blocks), n


def extract_main_text(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pages with ``text``, the main text, and ``container``, the path it was taken from.

    Each page names the container that holds most of its text; the pages of a
    host vote, and the text is taken from the host's winner.  A page without
    text there uses its own best container, and so does one whose article
    reaches beyond the winner.  What stands beside an article
    (menus, headers, footers, sidebars, notices, adverts, forms, comments) is
    left out wherever it is.

    Null or empty html: empty text and a null container.  Empty table: no rows.
    Very long pages: read whole, one at a time.  Null addresses form
    one host.  Repeated rows: extracted each, and each votes.  Broken markup:
    read as far as it goes.  ``columns`` (default: all) are carried along; those
    with a result's name are replaced.
    """
    ship_code()

    @F.pandas_udf("best string, score long, blocks array<struct<path: string, text: string>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page in batch:
                blocks = page_blocks(page)
                rows.append((*best_container(blocks), [{"path": p, "text": t} for p, beside, t in blocks if not beside]))
            yield pd.DataFrame({"best": pd.Series([r[0] for r in rows], dtype=object), "score": [r[1] for r in rows], "blocks": [r[2] for r in rows]})

    carried = [c for c in columns or pages.columns if c not in ("text", "container")]
    parsed = written(pages.select(
        F.struct(*carried).alias("row"), split_url(F.col("url").cast("string"))[0].alias("host"), parse(F.col("html").cast("string")).alias("page"),
    ), "page-blocks")
    votes = parsed.where("page.best is not null").groupBy("host", F.col("page.best").alias("path")).agg(F.count("*").alias("pages"), F.sum("page.score").alias("score"))
    # Written first, so that Spark knows its size and sends the pages' texts around only if there are very many hosts.
    winners = votes.groupBy("host").agg(F.max(F.struct("pages", "score", "path")).alias("won"))
    winners = written(winners.select("host", F.col("won.path").alias("winner")), "host-winners")

    def within(path):
        return F.filter("page.blocks", lambda b: (b["path"] == path) | b["path"].startswith(F.concat(path, F.lit("/"))))

    wider = F.col("winner").startswith(F.concat("page.best", F.lit("/"))) & ~F.col("winner").rlike(IN_ARTICLE)
    taken = parsed.join(winners, "host", "left").withColumn("winner", F.when(wider, F.col("page.best")).otherwise(F.col("winner")))
    taken = taken.withColumn("chosen", within(F.col("winner")))
    voted = F.size("chosen") > 0
    container = F.when(voted, F.col("winner")).otherwise(F.col("page.best"))
    chosen = F.when(voted, F.col("chosen")).otherwise(within(F.col("page.best")))
    text = F.coalesce(F.array_join(F.transform(chosen, lambda b: b["text"]), " "), F.lit(""))
    return taken.select("row.*", text.alias("text"), container.alias("container"))
