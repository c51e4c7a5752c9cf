"""Main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative, by how often pages with a marked
article have that tag outside of it; words in menus, adverts and the like score negative too. One scan finds the
stretch with the highest sum, and its words, without those of such elements, are the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content isn't shown as text, or isn't part of an article.
UNSEEN = ("script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "textarea", "select", "title")
#: Of these, the ones that hold plain text: without an end tag they reach to the end of the page.
RAW = ("script", "style", "noscript", "iframe", "textarea", "title")
#: What a head may hold; anything else ends it, as its end tag is optional.
IN_HEAD = frozenset(("head", "html", "base", "link", "meta", *UNSEEN))
BESIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
#: Words in a class, id or role that mark what stands beside an article.
BESIDE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright disclaimer discussion disqus dialog footer form header login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo promotion related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say how such an element is placed or built, not what it holds: a comment list holds comments.
PLACING = frozenset(
    "area bar block bottom box col column container content desktop group inner item items left link links list main mobile outer panel "
    "primary right row section secondary slot small sticky text top unit wrap wrapper zone".split()
)
#: First words of names that tell a state of the page, such as that it has a sidebar.
STATES = frozenset("has hide is no not show with without".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = ("article", "main")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW) + r""")\b(?:"[^"]*"|'[^']*'|[^"'<>])*(?<!/)>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^"'<>])*)>|<[!?/][^<>]*>""",
    re.S | re.I,
)
_UNSEEN_END = re.compile(r"</(" + "|".join(UNSEEN) + r")\b", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _beside(name: str, attributes: str) -> bool:
    if name in BESIDE:
        return True
    if not attributes or name in ("body", "html", *ARTICLES):
        return False
    return any(_names_beside(name) for m in _NAMES.findall(attributes) for name in "".join(m).split())


@lru_cache(1 << 14)
def _names_beside(name: str) -> bool:
    """Whether the last telling word of a class, id or role marks what stands beside an article."""
    words = [w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()) if w]
    while len(words) > 1 and words[-1] in PLACING:
        words.pop()
    return bool(words) and words[0] not in STATES and words[-1] in BESIDE_NAMES


def tokens(page: str) -> list[tuple[str, str, bool]]:
    """(tag, text, beside): one entry for each tag or text of a page; ``beside`` if inside a menu, advert or the like."""
    out: list[tuple[str, str, bool]] = []
    open_tags: list[tuple[str, bool, int]] = []
    forms: list[tuple[int, int]] = []
    last_end = {m[1].lower(): m.start() for m in _UNSEEN_END.finditer(page)}
    beside, at, in_head, unseen = 0, 0, False, ""

    def add_text(text: str) -> None:
        nonlocal in_head
        in_head = in_head and not text.strip()
        if text and not in_head and not unseen:
            out.append(("", text, beside > 0))

    def close() -> str:
        nonlocal beside
        name, aside, begin = open_tags.pop()
        beside -= aside
        if name == "form":
            forms.append((begin, len(out)))
        return name

    for m in _TOKEN.finditer(page):
        add_text(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if unseen:
            unseen = "" if m[2] and name == unseen else unseen
            continue
        if name == "head":
            in_head = not m[2]
            continue
        in_head = in_head and name in IN_HEAD
        if name in UNSEEN:
            if not m[2] and not m[4].endswith("/") and last_end.get(name, -1) >= at:
                unseen = name
            continue
        if in_head:
            continue
        if not m[2]:
            aside = name != "form" and _beside(name, m[4])
            if name not in VOID and not m[4].endswith("/") and (aside or name not in INLINE and name not in ("p", "li")):
                open_tags.append((name, aside, len(out)))
                beside += aside
            out.append((name, "", beside > 0))
        else:
            out.append(("/" + name, "", beside > 0))
            if any(name == n for n, *_ in open_tags):
                while close() != name:
                    pass
    add_text(page[at:])
    while open_tags:
        close()
    return _mark_forms(out, forms) if forms else out


def _mark_forms(parts: list[tuple[str, str, bool]], forms: list[tuple[int, int]]) -> list[tuple[str, str, bool]]:
    """Forms stand beside the article, but for those around it: they hold its mark, or most of the page's text."""
    size = list(accumulate((0 if beside else len(text.strip()) for _, text, beside in parts), initial=0))
    marks = list(accumulate((tag in ARTICLES for tag, _, _ in parts), initial=0))
    for begin, end in forms:
        if marks[end] == marks[begin] and 2 * (size[end] - size[begin]) <= size[-1]:
            parts[begin:end] = [(tag, text, True) for tag, text, _ in parts[begin:end]]
    return parts


def tag_weights(pages: list[str], most: float = 8.0, least: float = 0.01) -> dict[str, float]:
    """The negative score of each tag, from pages with one marked article: the rarer inside it, the lower."""
    inside, outside = Counter(), Counter()
    for page in pages:
        depth = 0
        for tag, _, beside in tokens(page):
            if tag in ARTICLES:
                depth += 1
            if tag and not beside:
                (inside if depth and tag.strip("/") not in ARTICLES else outside)[tag.strip("/")] += 1
            if tag.startswith("/") and tag[1:] in ARTICLES:
                depth -= 1
    return {t: -max(least, most * outside[t] / (inside[t] + outside[t])) for t in inside | outside}


def main_text(page: str | None, weights: dict[str, float], unknown: float = -0.5) -> str:
    """The main text of a page: blocks in page order, joined by one space; empty if the page has none."""
    parts = tokens(page or "")
    best, begin, end, score, start, depth = 0.0, 0, 0, 0.0, 0, 0
    for i, (tag, text, beside) in enumerate(parts):
        depth += (tag in ARTICLES) - (tag[:1] == "/" and tag[1:] in ARTICLES)
        if beside and depth > 0:
            continue  # an aside or advert amid an article doesn't end it
        if tag:
            score += weights.get(tag.strip("/"), unknown)
        else:
            score += len(text.split()) * (-0.5 if beside else 1)
        if score <= 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, begin, end = score, start, i + 1
    pieces = [(" " if tag.strip("/") not in INLINE else "") if tag else text for tag, text, beside in parts[begin:end] if tag or not beside]
    return " ".join(html.unescape("".join(pieces)).split())


def extract_text(pages: DataFrame, html: str = "html", labelled: int = 500, largest: int = 1 << 17) -> DataFrame:
    """``pages`` with ``text``, the main text of their html; an existing column of that name is replaced.

    Weights come from about ``labelled`` pages of up to ``largest`` characters that mark one article, picked by hash;
    without such pages every tag costs the same. Null and empty pages have an empty text.
    """
    marked = pages.select(F.col(html).alias("page")).where(F.length("page") <= largest).where(F.regexp_count("page", F.lit("(?i)<(article|main)\\b")) == 1)
    total = max(marked.count(), 1)
    picked = marked.where(F.pmod(F.xxhash64("page"), F.lit(total)) < labelled).limit(2 * labelled)
    weights = tag_weights([r.page for r in picked.collect()])

    @F.pandas_udf("string")
    def text(found: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in found], dtype=object)

    return pages.withColumn("text", text(F.col(html)))
