"""Main text of web pages by line-block distribution.

A page becomes one line per block element.  Menus, notices and other regions
that the markup names are gaps of empty lines.  A region that holds nearly all
of the page's text is not beside the article, whatever its name.  Summing text lengths over a
sliding window of lines shows where text surges and dives; what lies between
is the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import read_table

WINDOW = 3
# Window sum at which text surges on a page that does not mark its article.
SURGE_CHARS = 86

# A region with so many times the text of the rest holds the article itself.
WRAPPER_SHARE = 5

# Comments, elements whose content is no markup, and single tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|iframe|title|svg)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
BOILERPLATE = set("nav aside footer form button select dialog menu head".split())
ARTICLE = {"article", "main"}
# Words of class, id and role values that name a region beside the article.
NAMED = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|adv|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|gdpr|notices?|alert|newsletter|"
    r"subscri[a-z]*|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|comments?|disqus|respond|replies|related|recommended|"
    r"share|sharing|social|footer|masthead|site-?header|page-?header|top-?bar|popup|modal|overlay|widget|toolbar|"
    r"complementary|contentinfo|search|login|signup)(?![a-z])",
    re.IGNORECASE,
)
# Those of them that never name a wrapper around the article.
NEVER_AROUND = re.compile(
    r"(?<![a-z])(?:ads?|adv|advert[a-z]*|sponsor[a-z]*|cookies?|consent|gdpr|notices?|alert|newsletter|subscri[a-z]*|"
    r"comments?|disqus|respond|replies|related|recommended)(?![a-z])",
    re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that a block closes, so that they contain none.
WITHIN_CONTAINER = INLINE | {"p"}


def _beside_article(name: str, attributes: str, in_article: bool) -> str:
    """Whether an element is ``kept``, ``dropped``, or ``doubted``: dropped unless it wraps the article."""
    if name in ARTICLE or name in ("html", "body"):
        return "kept"
    if name != "form" and (name in BOILERPLATE or name == "header" and not in_article):
        return "dropped"
    named = " ".join("".join(values) for values in ATTRIBUTE.findall(attributes))
    if name == "form" or NAMED.search(named) or not in_article and "header" in named.lower().split():
        return "dropped" if NEVER_AROUND.search(named) else "doubted"
    return "kept"


def page_lines(
    page: str, wrappers: Set[int] = frozenset()
) -> tuple[list[tuple[str, int, bool, int]], list[list[int]], dict[int, int]]:
    """``(text, length outside links, inside the marked article, container)`` per block.

    ``wrappers`` has the positions of tags that are kept although their name
    speaks against them.  The third result has the positions of other such
    tags and the length of the text that went with them.

    A boilerplate region leaves a gap of ``WINDOW`` empty lines.  A container is
    an index into the second list, which has its first line and the one after its last.
    """
    lines: list[tuple[str, int, bool, int]] = []
    spans = [[0, 0]]  # the page, then each container
    # Name, dropped, inside the article, container of blocks in it, container around its block.
    stack: list[tuple[str, str, bool, int, int]] = []
    pieces: list[str] = []
    linked = at = 0
    # Open tags by name, and for doubted ones their depth, position and the text lost before.
    opened: Counter[str] = Counter()
    doubted: list[tuple[int, int, int]] = []
    lost: dict[int, int] = {}
    passed = 0

    def close(depth: int) -> None:
        opened.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]
        while doubted and doubted[-1][0] >= depth:
            _, position, before = doubted.pop()
            lost[position] = passed - before

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), bool(stack) and stack[-1][2], stack[-1][4] if stack else 0))
        pieces.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        state = stack[-1][1] if stack else "kept"
        dropped = state != "kept"
        if token.start() > at and state != "dropped":
            text = page[at : token.start()]
            in_link = any(name == "a" for name, *_ in stack[-3:])
            if dropped:
                passed += 0 if in_link else len(" ".join(text.split()))
            else:
                pieces.append(text)
                linked += len(text) if in_link else 0
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE and not dropped:
            flush()
        if token["end"]:
            if opened[name] > 0:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name)
                for closed, _, _, container, _ in stack[depth:]:
                    if closed not in WITHIN_CONTAINER:
                        spans[container][1] = len(lines)
                close(depth)
        elif name in EMPTY:
            if name == "br" and not dropped:
                pieces.append(" ")
        else:
            if name not in INLINE:
                while stack and stack[-1][0] in WITHIN_CONTAINER:
                    close(len(stack) - 1)
            inside = bool(stack) and stack[-1][2]
            around_state = stack[-1][1] if stack else "kept"
            dropped = around_state != "kept"
            state = "dropped"
            if around_state != "dropped":
                state = _beside_article(name, token["attributes"], inside)
                if state == "doubted":
                    if token.start() in wrappers:
                        state = "kept"
                    else:
                        doubted.append((len(stack), token.start(), passed))
                if dropped and state == "kept":
                    state = "doubted"
            if state != "kept" and not dropped and name not in INLINE:
                lines.extend([("", 0, inside, 0)] * WINDOW)
            container, around = stack[-1][3:] if stack else (0, 0)
            if name not in INLINE:
                around = container
            if name not in WITHIN_CONTAINER:
                container = len(spans)
                spans.append([len(lines), 0])
            stack.append((name, state, inside or name in ARTICLE, container, around))
            opened[name] += 1
    if not (stack and stack[-1][1] != "kept"):
        pieces.append(page[at:])
        flush()
    elif stack[-1][1] == "doubted":
        passed += len(" ".join(page[at:].split()))
    for container in {0, *(entry[3] for entry in stack)}:
        spans[container][1] = len(lines)
    close(0)
    return lines, spans, lost


def text_ranges(lengths: list[int], surge: int) -> list[tuple[int, int]]:
    """Line ranges around each surge of the window sums.

    A range reaches from the last empty window before the sums rise to
    ``surge`` to the next empty window, where they have dived to zero.
    """
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    found, start, risen = [], 0, False
    for i, total in enumerate([*sums, 0]):
        if total == 0:
            if risen:
                found.append((start, i))
            start, risen = i + 1, False
        risen = risen or total >= surge
    return found


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty for a null or empty page."""
    wrappers: set[int] = set()
    while True:
        lines, spans, lost = page_lines(page or "", wrappers)
        most = max(lost.values(), default=0)
        if most <= max(SURGE_CHARS, WRAPPER_SHARE * sum(own for _, own, *_ in lines)):
            break
        # Wrappers inside one another hold nearly the same text.
        wrappers |= {position for position, n in lost.items() if n * (WRAPPER_SHARE + 1) > most * WRAPPER_SHARE}
    marked = [line for line in lines if line[2]]
    if any(text for text, *_ in marked):
        # The page marks its article: any text in there makes a surge.
        lines, surge = marked, 1
        lengths = [len(text) for text, *_ in lines]
    else:
        # What was dropped beside the body text does not part it from its title or last lines.
        held: Counter[int] = Counter()
        for _, own, _, container in lines:
            held[container] += own
        first, end = spans[max(held, key=held.__getitem__, default=0)]
        lines = [line for i, line in enumerate(lines) if line[0] or not first <= i < end]
        lengths = [own for _, own, *_ in lines]
        peak = max((sum(lengths[i : i + WINDOW]) for i in range(len(lengths))), default=0)
        surge = max(1, min(SURGE_CHARS, peak))
    ranges = text_ranges(lengths, surge)
    if not ranges:
        return ""
    # Short blocks between two ranges belong to the article too.
    return "\n".join(text for text, *_ in lines[ranges[0][0] : ranges[-1][1]] if text)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page, extracted from its whole html."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=batch["html"].map(main_text)).drop(columns="html")

    ids = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html")
    return ids.mapInPandas(extract, "page_id string, url string, text string").withColumn(
        "page_id", F.col("page_id").cast("long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page and its length in code points."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
