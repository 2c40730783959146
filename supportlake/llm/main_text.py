"""The main text of web pages: blocks are split into content and boilerplate by a minimum cut."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text of the page: those that last until their end tag, if need be to the page's end,
#: and those that may also be empty (``<svg/>``) or lack an end tag, which then hides nothing.
HIDDEN = "script|style|noscript|title|textarea|iframe"
EMBEDDED = "template|select|svg|math|object|canvas|audio|video"
#: Elements that do not break a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr picture source track param embed map area "
                   "template select svg math object canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
BOILERPLATE_TAGS = frozenset("nav footer aside form header menu dialog button".split())
#: Words in class, id or role that name a boilerplate or a content container.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies copyright disclaimer discussion footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice notices overlay pagination popup promo promoted promotion recommended related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments discussion replies respond".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
#: Starting weights: a constant; in a content container; in a boilerplate container; share of link text;
#: words up to 40, as a share of 40; heading; ends like a sentence.
PRIOR = np.array([-1.0, 4.0, -5.0, -3.0, 2.0, 0.5, 1.0])
ADJACENT, SIBLING = 0.5, 0.5
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(?P<embedded>{EMBEDDED})(?=[\s/>])[^>]*(?:(?<=/)>|(?<!/)>.*?</(?P=embedded)\s*>)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass(frozen=True)
class Block:
    """A run of text between block-level tags, with what the classifier looks at."""

    text: str
    parent: int
    features: tuple[float, ...]
    in_article: bool


def _kind(tag: str, attributes: str, around: int) -> int:
    """1 in a content container, below 0 in a boilerplate one, 0 in neither.

    Boilerplate lasts until ``main`` opens (-2). If only a class or id names it,
    an ``article`` ends it too (-1), for layout wrappers have names like
    ``has-sidebar``; comments stay boilerplate, as each may be an ``article``.
    An article's own classes often name its topic (``category-social``): they
    count only if one is such a word as a whole, and none names content.
    """
    if tag == "main":
        return 1
    if around < -1 or (tag in BOILERPLATE_TAGS and not (tag == "header" and around > 0)):
        return -2
    names = [(name.lower(), w.lower()) for name, *found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found))] if attributes else ()
    named = [(name, w) for name, w in names if w in BOILERPLATE_WORDS]
    if tag == "article" and named and not any(name == "role" or w in COMMENT_WORDS for name, w in named):
        classes = {c.lower() for _, *found in _NAMES.findall(attributes) for c in "".join(found).split()}
        if not classes & BOILERPLATE_WORDS or any(w in CONTENT_WORDS for _, w in names):
            return 1
    if named and tag not in ("html", "body"):
        return -2 if any(name == "role" or w in COMMENT_WORDS for name, w in named) else -1
    if tag == "article":
        return 1
    return 1 if around == 0 and any(w in CONTENT_WORDS for _, w in names) else around


def blocks_of(page: str) -> list[Block]:
    """Text blocks in page order. Character references are decoded and white space in a block becomes one space."""
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]  # tag, number, kind, in an article
    blocks: list[Block] = []
    parts: list[str] = []
    linked, in_link, heading, number, at = 0, False, False, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            _, parent, kind, in_article = stack[-1]
            blocks.append(Block(text, parent, (
                1.0, float(kind > 0), float(kind < 0), min(1.0, linked / len(text)), min(40, text.count(" ") + 1) / 40,
                float(heading), float(text[-1] in ".!?…。:;\"'”»)")), in_article))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = token["tag"].lower() if token["tag"] else ""
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token["end"]
            continue
        flush()
        if token["end"]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            enders = ENDED_BY.get(stack[-1][0], frozenset())
            if enders is None or tag in enders:
                stack.pop()
            number += 1
            _, _, around, in_article = stack[-1]
            kind = _kind(tag, token["attributes"], around)
            stack.append((tag, number, kind, kind > 0 and (in_article or tag in ("article", "main"))))
        heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit() and not token["end"]
    parts.append(page[at:])
    flush()
    return blocks


def content_side(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut between content and boilerplate by maximum flow.

    A positive cost is the capacity from the content terminal to the block, a
    negative one that from the block to the boilerplate terminal; an edge costs
    its weight if its ends are parted. Flow is sent along shortest paths from
    each block with capacity left to blocks that still can pass it on. Blocks
    that cannot reach any such block lie on the content side.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, weight in edges:
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    left, content = list(costs), [False] * len(costs)
    for source in range(len(costs)):
        while left[source] > 0 and not content[source]:
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                here = queue.popleft()
                for there, room in near[here].items():
                    if room > 1e-9 and there not in came and not content[there]:
                        came[there] = here
                        if left[there] < -1e-9:
                            sink = there
                            break
                        queue.append(there)
            if sink < 0:
                for block in came:
                    content[block] = True
                break
            path = [sink]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(left[source], -left[sink], *(near[b][a] for a, b in zip(path, path[1:], strict=False)))
            for a, b in zip(path, path[1:], strict=False):
                near[b][a] -= flow
                near[a][b] += flow
            left[source] -= flow
            left[sink] += flow
    return content


def extract_main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page in page order, joined by a newline; empty for a null or empty page."""
    blocks = blocks_of(page) if page else []
    if not blocks:
        return ""
    costs = (np.array([b.features for b in blocks]) @ weights).tolist()
    edges, last = [(i - 1, i, ADJACENT) for i in range(1, len(blocks))], {}
    for i, block in enumerate(blocks):
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return "\n".join(b.text for b, kept in zip(blocks, content_side(costs, edges), strict=True) if kept)


def train_block_weights(pages: DataFrame, sample: int = 2_000, strength: float = 5.0, steps: int = 200) -> np.ndarray:
    """Logistic regression that tells content blocks from others, learnt from pages that mark their article.

    At most about ``sample`` pages are read, chosen by a hash of the page. Their
    blocks inside ``article`` or ``main`` are the examples of content. The weights
    stay near ``PRIOR`` (with ``strength``) where examples say little, and equal it
    without any.
    """
    rows = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("html")
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b for page in batch.column(0) for b in blocks_of(page.as_py())]
            yield pa.RecordBatch.from_pydict({
                "features": pa.array([b.features for b in found], pa.list_(pa.float64())),
                "content": pa.array([b.in_article for b in found], pa.bool_())})

    seen = (chosen.mapInArrow(examples, "features array<double>, content boolean")
            .groupBy("features", "content").count().toPandas())
    weights = PRIOR.copy()
    if len(seen):
        x, y, n = np.stack(seen["features"]), seen["content"].to_numpy(float), seen["count"].to_numpy(float)
        n = n / n.sum() * 100
        for _ in range(steps):
            guess = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (n * (guess - y)) + strength * (weights - PRIOR)
            curve = (x * (n * guess * (1 - guess))[:, None]).T @ x + strength * np.eye(len(PRIOR))
            step = np.linalg.solve(curve, slope)
            weights -= step
            if np.abs(step).max() < 1e-6:
                break
    return weights


def main_texts(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its whole ``html``; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract_main_text(page.as_py(), weights) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kind}, url string, text string, n_chars long")
