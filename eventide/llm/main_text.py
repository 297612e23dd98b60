"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block of a page becomes a line, and parts that are marked
as menus, notices, forms and the like become a gap of empty lines. The text length outside
links is summed over windows of ``WINDOW`` lines. The main text starts where the sum surges
and ends where it dives to nothing; everything between is kept, short lines included. What
interrupts the text inside its own container, such as an advert, does not end it. Where the text
lies in an article element, it reaches to that element's ends.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.shipping import ship_with_tasks

WINDOW = 3
SURGE = 60  # characters outside links in a window

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|svg|math|iframe|object|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>
      | </?[a-z][^>]*>
      | <[!?][^>]*>""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre search section "
    "select summary table tbody td tfoot th thead title tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head header menu nav search select title".split())
# Words in a class, id or role that mark something other than the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "contentinfo cookie cookies copyright disqus footer header login menu modal nav navbar navigation newsletter "
    "notice notices pagination pager popup promo promoted related search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
CONTAINER_TAGS = CONTENT_TAGS | {"div", "section", "td"}
NEVER_BOILERPLATE = CONTENT_TAGS | {"html", "body"}
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in NEVER_BOILERPLATE or tag in EMPTY_TAGS:
        return False
    if tag in BOILERPLATE_TAGS:
        return not (tag == "header" and in_content)  # an article's own header holds its title
    for value in ATTRIBUTE.findall(attributes):
        if not BOILERPLATE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", value.lower())):
            return True
    return False


def page_lines(html: str) -> tuple[list[tuple[str, int, int, int]], list[int]]:
    """The page's lines, and for each container the number of the one around it.

    A line has its text, the length outside links, and the numbers of the article element and
    of the container that hold it. Both are 0 outside; container 0 is the page.
    """
    lines: list[tuple[str, int, int, int]] = []
    parents, around, unclosed = [0], [("", 0)], Counter()
    parts: list[str] = []
    plain = at = links = content = articles = depth = 0
    skipped = ""

    def end_line() -> None:
        nonlocal plain
        if parts:
            text = " ".join(entities.unescape("".join(parts)).split())
            if text:
                lines.append((text, min(plain, len(text)), articles if content else 0, around[-1][1]))
            parts.clear()
        plain = 0

    for m in TAG.finditer(html):
        if m.start() > at and not skipped:
            text = html[at : m.start()]
            parts.append(text)
            if not links:
                plain += len(text.strip())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = bool(m[2])
        if skipped and not closing and tag in NEVER_BOILERPLATE:
            skipped = ""  # what was being left out is never closed
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
            continue
        if tag in BLOCKS:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if tag == "a":
            links = not closing
        if tag in CONTENT_TAGS:
            articles += not closing and not content
            content = max(0, content + (-1 if closing else 1))
        if not closing and _is_boilerplate(tag, m[4] or "", content > 0):
            if tag in BLOCKS:
                if not content:
                    lines.extend([("", 0, 0, 0)] * WINDOW)
            skipped, depth = tag, 1
        elif tag in CONTAINER_TAGS and not closing:
            parents.append(around[-1][1])
            around.append((tag, len(parents) - 1))
            unclosed[tag] += 1
        elif closing and unclosed[tag]:
            last = ""
            while last != tag:
                last = around.pop()[0]
                unclosed[last] -= 1
    if not skipped and at < len(html):
        parts.append(html[at:])
        plain += len(parts[-1].strip())
    end_line()
    return lines, parents


def _container_spans(lines: list[tuple[str, int, int, int]], parents: list[int]) -> dict[int, range]:
    """For each line with text outside links, the lines from the first to the last such one of its container.

    A container of a single line is a paragraph of the container around it.
    """
    held = [0] * len(parents)
    first, last = [len(lines)] * len(parents), [-1] * len(parents)
    own = {i: holder for i, (_, n, _, holder) in enumerate(lines) if n}
    for holder in own.values():
        held[holder] += 1
    for k in range(len(parents) - 1, 0, -1):  # inner containers have higher numbers
        held[parents[k]] += held[k]
    for i, holder in own.items():
        while holder and held[holder] == 1:
            holder = parents[holder]
        own[i] = holder
        first[holder], last[holder] = min(first[holder], i), max(last[holder], i)
    for k in range(len(parents) - 1, 0, -1):
        if parents[k]:  # the page itself also holds what is not its text
            first[parents[k]], last[parents[k]] = min(first[parents[k]], first[k]), max(last[parents[k]], last[k])
    return {i: range(first[holder], last[holder] + 1) for i, holder in own.items()}


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line; empty where there is none."""
    lines, parents = page_lines(html or "")
    sums = [sum(n for _, n, _, _ in lines[i : i + WINDOW]) for i in range(len(lines))]
    runs, start = [], None
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = i
        elif not total and start is not None:
            peak = max(sums[start:i])
            start = next(k for k in range(start, i) if lines[k][1])  # a window begins before its text does
            runs.append((peak, start, i))
            start = None
    surges = [run for run in runs if run[0] >= SURGE] or sorted(runs, reverse=True)[:1]
    inside = {i for _, first, end in surges for i in range(first, end)}
    spans = _container_spans(lines, parents)
    done = 0  # containers may be nested deeply, so each line is added once
    for first, end in sorted({(spans[i].start, spans[i].stop) for i in inside if i in spans}):
        inside.update(range(max(first, done), end))
        done = max(done, end)
    # Without any text outside links, an article element still says where the article is.
    articles = {lines[i][2] for i in inside or range(len(lines))} - {0}
    return "\n".join(text for i, (text, _, article, _) in enumerate(lines) if text and (i in inside or article in articles))


@F.pandas_udf(StringType())
def main_text_column(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Blocks are joined by a line break in page order, white space inside a block is one space
    and character references are decoded. Null and empty pages have an empty text. Other
    columns of ``pages`` are ignored.
    """
    found = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), main_text_column(F.col(html_col)).alias("text")
    )
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


ship_with_tasks(__name__)
