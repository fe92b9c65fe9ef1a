"""Main text of web pages, found by the template that the pages of a host share.

A page is a sequence of tokens: elements, known by their path from the root, and blocks of text under
such a path. Tokens of a host that occur equally often on each of its pages form an equivalence class.
A class that holds an element is part of the template; one of texts alone is an article that several
pages copy. Classes nest by their paths. What the template leaves open are its slots, and those that
are no menu, header, footer, sidebar, notice, advert, form or reader comment hold the main text.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.llm.common import written

#: A comment, declaration, script or style as a whole, or one tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>?)",
    re.IGNORECASE | re.DOTALL,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

#: Elements that stand within a line of text and don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math meter nobr output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag. All but those that are inline end a block; br is white space.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing, and the open ones that they close. A paragraph ends at any block.
CLOSES = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "tr": {"p", "td", "th", "tr"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}}

#: Elements that hold no main text.
LEFT_OUT = set("head nav footer aside form button select textarea dialog menu noscript template iframe object svg canvas audio video".split())
#: Words in the class, id or role of such elements: menus, sidebars, footers, notices, adverts, forms, comments.
LEFT_OUT_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo"
    " notice notices cookie cookies consent gdpr banner alert popup modal ad ads advert adverts advertisement sponsor sponsored promo"
    " form newsletter subscribe login search comment comments commentlist disqus respond replies".split()
)
HEADER_WORDS = {"header", "masthead"}
#: Words in front of a name that only say how the rest of the page looks, as in "with-sidebar".
ABOUT_OTHERS = {"has", "with", "no", "without"}

TOKENS = "host string, path string, text long, pages long, total long, vector long, chars long, linked long"


def _element(name: str, attributes: str) -> str:
    """An element's name with its classes, id and role, in which numbers don't count."""
    named = " ".join(m[1].strip("\"'") for m in NAMING.finditer(attributes)) if "=" in attributes else ""
    return ".".join([name, *sorted({re.sub(r"\d+", "#", w) for w in re.findall(r"[\w-]+", named.lower())})])


def _name(path: str) -> str:
    """Name of the last element of a path."""
    return path.rpartition(" ")[2].partition(".")[0]


@lru_cache(100_000)
def rank(path: str) -> int:
    """What an element's path says about text in it: 2 in an article, 1 in the main part, 0 unknown, -1 left out."""
    found = 0
    for element in path.split():
        name, *names = element.split(".")
        words = {w for n in names for w in re.split(r"[-_]", n) if re.split(r"[-_]", n)[0] not in ABOUT_OTHERS}
        if name in ("html", "body"):
            continue
        if name in LEFT_OUT or words & LEFT_OUT_WORDS or (not found and (name == "header" or words & HEADER_WORDS)):
            return -1
        found = max(found, 2 if name == "article" else 1 if name == "main" or "main" in names else 0)
    return found


def blocks(html: str) -> tuple[list[str], list[tuple[str, str, int]]]:
    """Paths of all elements that are no part of a line, and the blocks of text: path, text, characters in links."""
    paths, found, stack, text, at, linked, in_link = [""], [], [""], [], 0, 0, False

    def close() -> None:
        nonlocal linked
        if text and (line := " ".join("".join(text).split())):
            found.append((stack[-1], line, linked))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(unescape(piece) if "&" in piece else piece)
        linked += len(piece) if in_link else 0

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            in_link = not tag["end"]
        if not name or name == "br" or name in INLINE:
            continue
        close()
        if name in VOID:
            continue
        if tag["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if _name(stack[i]) == name), None)
            if depth:
                del stack[depth:]
            continue
        while _name(stack[-1]) in CLOSES.get(name, {"p"}):
            stack.pop()
        stack.append(f"{stack[-1]} {_element(name, tag['attributes'])}")
        paths.append(stack[-1])
    add(html[at:])
    close()
    return paths, found


def _text_key(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") - 2**63


def count_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tokens of pages (host, page, html): on how many pages, how often, and a fingerprint of the counts by page."""
    for batch in batches:
        totals: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0, 0, 0])
        for host, page, html in zip(batch["host"], batch["page"], batch["html"], strict=True):
            counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
            paths, texts = blocks(html)
            for path in paths:
                counts[path, None][0] += 1
            for path, text, linked in texts:
                counts[path, _text_key(path, text)][0] += 1
                counts[path, None][1] += len(text)
                counts[path, None][2] += linked
            for token, (n, chars, linked) in counts.items():
                sums = totals[host, *token]
                # Fingerprints of pages combine by exclusive or, in any order and in any part of the data.
                for i, value in enumerate((1, n, 0, chars, linked)):
                    sums[i] += value
                sums[2] ^= hash((page, n))
        rows = [(*token, *sums) for token, sums in totals.items()]
        yield pd.DataFrame(rows, columns=["host", "path", "text", "pages", "total", "vector", "chars", "linked"], dtype=object)


def templates(pages: DataFrame, min_pages: int = 20) -> DataFrame:
    """The template of each host (host, page, html) with at least ``min_pages`` pages, as host and JSON.

    It holds the slots, each path with the characters and the linked characters that it encloses, and
    the keys of texts that stand on every page once.
    """
    counted = pages.where("host is not null and html is not null").mapInPandas(count_tokens, TOKENS)
    sums = [F.sum(c).alias(c) for c in ("pages", "total", "chars", "linked")]
    tokens = counted.groupBy("host", "path", "text").agg(*sums, F.bit_xor("vector").alias("vector")).where(F.col("pages") >= min_pages)
    member = F.struct("path", "text", "chars", "linked")
    classes = tokens.groupBy("host", "pages", "total", "vector").agg(F.collect_list(member).alias("tokens"))
    # Every page has the empty path once, so its class holds what is on every page once.
    slots = F.filter("tokens", lambda t: t["text"].isNull())
    fixed = F.when(F.exists("tokens", lambda t: t["path"] == ""), F.filter("tokens", lambda t: t["text"].isNotNull())["text"])
    valid = classes.select("host", slots.alias("slots"), F.coalesce(fixed, F.array().cast("array<long>")).alias("fixed")).where(F.size("slots") > 0)
    parts = F.struct(F.flatten(F.collect_list("slots")).alias("slots"), F.flatten(F.collect_list("fixed")).alias("fixed"))
    return valid.groupBy("host").agg(F.to_json(parts).alias("template"))


def _around(path: str) -> Iterator[str]:
    """A path and those that enclose it, up to the page's body."""
    while path and _name(path) not in ("html", "body"):
        yield path
        path = path.rpartition(" ")[0]


@lru_cache(1000)
def _read_template(template: str | None) -> tuple[frozenset[int], frozenset[str]]:
    """Keys of the template's own texts, and the paths of unnamed slots that hold mostly links."""
    found = json.loads(template) if template else {"slots": [], "fixed": []}
    chars, linked = defaultdict(int), defaultdict(int)
    for slot in found["slots"]:
        if rank(slot["path"]) == 0:
            for path in _around(slot["path"]):  # a slot encloses those that are nested in it
                chars[path] += slot["chars"]
                linked[path] += slot["linked"]
    return frozenset(found["fixed"]), frozenset(p for p in chars if 2 * linked[p] > chars[p])


def main_text(html: str | None, template: str | None = None) -> str:
    """The blocks of main text of a page, joined by a space."""
    fixed, menus = _read_template(template)
    _, texts = blocks(html or "")
    best = max((rank(path) for path, _, _ in texts), default=0)
    slots = ((p, t) for p, t, _ in texts if rank(p) == best >= 0 and (best or menus.isdisjoint(_around(p))))
    return " ".join(t for p, t in slots if not fixed or _text_key(p, t) not in fixed)


def page_text(pages: DataFrame, min_pages: int = 20) -> DataFrame:
    """``pages`` (url, html) with their main text in ``text``; other columns stay as they are.

    Pages of hosts with fewer than ``min_pages`` pages, and those without a url, have no template:
    only the names of their own elements tell what is main text. A null page has an empty text.
    Repeated rows stay, and count as pages of their own.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.when(host != "", host)
    seen = pages.select(host.alias("host"), F.monotonically_increasing_id().alias("page"), "html")
    found = written(templates(seen, min_pages), "page-templates").select(F.struct("host", "template").alias("_site"))

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, t) for h, t in zip(html, template, strict=True)], dtype=object)

    joined = pages.join(found, host == F.col("_site.host"), "left")
    text = extract(pages["html"], F.col("_site.template")).alias("text")
    return joined.select(*[pages[c] for c in pages.columns if c != "text"], text)
