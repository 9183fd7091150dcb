"""Main text of web pages, from the containers that each host's pages agree on.

Pages of one host share a few templates. Every page votes for the smallest container that holds
nearly all of its running text and its headline, by generalised path (tags with their classes,
digits folded). A page whose own choice few others share is read from the path with most votes on
its host that holds most of the page's text, if there is one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.scratch import written
from coursetrail.llm.textbytes import small_batches

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "nav", "header", "footer", "aside", "form",
               "table", "tr", "tbody", "ul", "ol", "dl", "figure", "blockquote", "details"}
_BLOCKS = _CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "br", "th",
                         "figcaption", "caption", "address", "summary"}
_LEFT_OUT = {"nav", "footer", "aside", "head", "button", "dialog", "menu"}
#: Words in a class or id that mark menus, notices, adverts and readers' comments; ``has-sidebar`` only tells of one.
_MARKS = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|footer\w*|cookies?"
    r"|consent|notices?|popup|modal|newsletter|subscribe|comments?|replies|reply|disqus|related|share|social|widget)"
    r"(?=$|[\s_-])", re.I)
_READERS = re.compile(r"comment|repl(?:y|ies)|disqus", re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SLICE_BYTES = 4 << 20
#: Share of a page's running text that its best container holds; an article or main element needs half.
NEARLY_ALL = 0.9
#: Share of a page's running text that a path chosen by its host must hold.
MOST = 0.75
#: Share of a host's votes from which a path counts as one of its templates.
TEMPLATE = 0.05


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], bool, bool, bool, str]]:
    """(path of containers, left out, in a link, in a headline, text) of each stretch of a page's text, in page order.

    An empty text marks the edge of a block.
    """
    # Each container has a number; the page itself is 0, and parents come before what they hold.
    paths: list[tuple[str, ...]] = [()]
    parents, closed, marks, opened = [0], [False], {}, [0]
    found: list[tuple[int, bool, bool, str]] = []
    links, at, headline = 0, 0, False
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            found.append((opened[-1], links > 0, headline, page[at : token.start()]))
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            found.append((opened[-1], False, False, ""))
            headline = tag == "h1" and not token[2]
        if tag == "a":
            links = 0 if token[2] else 1
        if tag not in _CONTAINERS and tag not in _LEFT_OUT:
            continue
        if not token[2]:
            if token[4].endswith("/"):
                continue
            names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(token[4])} if token[4] else {}
            marked = [v for v in names.values() if _MARKS.search(v)]
            if (marked or tag == "form") and tag not in ("html", "body"):  # some sites wrap the whole page in a form
                marks[len(paths)] = any(_READERS.search(v) for v in marked)
            path = paths[opened[-1]]
            # An article's own header holds its title; any other header belongs to the site.
            site_header = tag == "header" and not any(p.split(".")[0] in ("article", "main") for p in path)
            closed.append(closed[opened[-1]] or tag in _LEFT_OUT or site_header)
            kind = ".".join([tag, *sorted(names.get("class", "").lower().split())])
            parents.append(opened[-1])
            opened.append(len(paths))
            paths.append((*path, re.sub(r"\d+", "0", kind)))
        else:
            for k in range(len(opened) - 1, 0, -1):  # closes what was left open inside
                if paths[opened[k]][-1].split(".")[0] == tag:
                    del opened[k:]
                    break
    if at < len(page):
        found.append((opened[-1], links > 0, headline, page[at:]))
    own = [0] * len(paths)
    running = any(text.strip() for box, link, _, text in found if not link and not closed[box])
    for box, link, _, text in found:
        if not (link and running) and not closed[box]:
            own[box] += len(text.strip())
    out = left_out(paths, parents, closed, marks, own)
    for box, link, title, text in found:
        yield paths[box], out[box], link, title, text


def left_out(paths: list[tuple[str, ...]], parents: list[int], closed: list[bool], marks: dict[int, bool], own: list[int]) -> list[bool]:
    """Which containers are no part of the main text: closed ones, and marked ones that don't hold it.

    ``marks`` says of each marked container whether it is marked as readers' comments; ``own`` counts the
    letters of running text directly in each container. A mark doesn't count on what holds the main
    element, or the article or most of the text where no article stands elsewhere.
    """
    marks = {k: v for k, v in marks.items() if not closed[k]}
    size, articles, mains = list(own), [0] * len(own), [False] * len(own)
    if marks:
        for k in range(len(own) - 1, 0, -1):
            tag = paths[k][-1].split(".")[0]
            articles[k] += tag in ("article", "main") and k not in marks and size[k] > 0
            mains[k] |= tag == "main" and size[k] > 0
            size[parents[k]] += size[k]
            articles[parents[k]] += articles[k]
            mains[parents[k]] |= mains[k]
    while True:
        out = list(closed)
        for k in range(1, len(out)):
            out[k] = out[k] or out[parents[k]] or k in marks
        if not marks:
            return out
        rest = sum(n for n, o in zip(own, out, strict=True) if not o)
        elsewhere = any(size[k] and not out[k] and paths[k][-1].split(".")[0] in ("article", "main") for k in range(1, len(out)))
        holds = next((k for k, readers in marks.items() if not out[parents[k]] and (mains[k] or (
            not elsewhere and ((articles[k] and size[k] > rest) or 2 * size[k] > size[0]) and (not readers or 10 * rest < size[0])))), None)
        if holds is None:
            return out
        del marks[holds]


def container_scores(stretches: list) -> tuple[dict[tuple[str, ...], int], tuple[str, ...] | None]:
    """(letters of running text that each container holds at any depth, container of the headline).

    Text in links counts only if there is no other.
    """
    own: dict[tuple[str, ...], int] = {}
    title = None
    running = any(text.strip() for _, out, link, _, text in stretches if not out and not link)
    for path, out, link, headline, text in stretches:
        n = 0 if out else len(text.strip())
        if n and not (link and running):
            own[path] = own.get(path, 0) + n
        if n and headline and title is None:
            title = path
    scores: dict[tuple[str, ...], int] = {}
    for path, n in own.items():
        for depth in range(len(path) + 1):
            scores[path[:depth]] = scores.get(path[:depth], 0) + n
    return scores, title


def best_container(scores: dict[tuple[str, ...], int], title: tuple[str, ...] | None) -> tuple[str, ...] | None:
    """The outermost article or main element with half of the text, or else the smallest container with nearly all.

    It is widened to hold the headline too, but not to the whole page.
    """
    if not scores:
        return None
    articles = [p for p, n in scores.items() if p and p[-1].split(".")[0] in ("article", "main") and 2 * n >= scores[()]]
    best = min(articles, key=lambda p: (len(p), -scores[p], p)) if articles else max(
        (p for p, n in scores.items() if n >= NEARLY_ALL * scores[()]), key=len)
    if title is not None:
        shared = next((k for k, (a, b) in enumerate(zip(best, title)) if a != b), min(len(best), len(title)))
        if shared and best[shared - 1].split(".")[0] not in ("html", "body"):
            best = best[:shared]
    return best


def text_below(stretches: list, container: tuple[str, ...]) -> str:
    """Text of every container with this path, one line per block."""
    lines: list[str] = []
    line: list[str] = []
    for path, out, _, _, text in stretches:
        if text and not out and path[: len(container)] == container:
            line.append(text)
        if not text and line:
            lines.append("".join(line))
            line = []
    lines.append("".join(line))
    decoded = (" ".join(html.unescape(x).split()) for x in lines)
    return "\n".join(x for x in decoded if x)


def main_text(page: str | None, containers: list[str] | None) -> str:
    """Text of a page, given its host's paths, those with most votes first."""
    if not page:
        return ""
    stretches = list(blocks(page))
    scores, title = container_scores(stretches)
    container = best_container(scores, title)
    chosen = [tuple(c.split("/")) if c else () for c in containers or []]
    if container not in chosen:
        container = next((c for c in chosen if scores.get(c, 0) >= MOST * scores.get((), 1)), container)
    return "" if container is None else text_below(stretches, container)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[^:]*://([^/?#]*)", 1))


def winning_paths(pages: DataFrame) -> DataFrame:
    """(host, containers): the paths of each host's templates, by the running text of the pages that vote for them."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, str], int] = {}
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                scores, title = container_scores(list(blocks(page or "")))
                best = best_container(scores, title)
                if best is not None:
                    key = site, "/".join(best)
                    sums[key] = sums.get(key, 0) + scores[best]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.string()),
                 pa.array(list(sums.values()), pa.int64())], ["host", "container", "score"])

    votes = written(pages.select(host(F.col("url")).alias("host"), F.col("html").cast("string"))
                    .mapInArrow(vote, "host string, container string, score long")
                    .groupBy("host", "container").agg(F.sum("score").alias("score")), "votes")
    enough = votes.groupBy("host").agg((F.sum("score") * TEMPLATE).alias("enough"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("rank"), "container")))
    return (votes.join(enough, "host").where("score >= enough").groupBy("host")
            .agg(ranked.getField("container").alias("containers")))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``, whatever other columns it has.

    A null or empty html gives an empty text. Pages whose url is null or names no host vote
    together. Repeated rows each give a row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, _SLICE_BYTES):
                texts = [main_text(p, c) for p, c in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        host(F.col("url")).alias("host"))
    return (rows.join(winning_paths(pages), "host", "left").select("page_id", "url", "html", "containers")
            .mapInArrow(read, "page_id long, url string, text string"))
