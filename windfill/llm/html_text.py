"""The main text of web pages: a page is cut into its leaf blocks, and a linear-chain conditional
random field labels each block as article or not from the elements around it, its text and its
neighbours' labels."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfill.llm.text import some_rows
from windfill.sources.tables import table_path

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][a-zA-Z0-9]*)([^>]*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
# Elements that stand within a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FEATURE_BITS = 14


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """The leaf blocks of a page in order: names around the block (tags, and the words of class, id
    and role, outermost first), text with references decoded and white space as one space, and the
    share of the text within links. Unclosed, crossed and cut-off elements are tolerated."""
    out: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = in_link = at = 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append((stack[-1][1] if stack else (), text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * (in_link > 0)
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing, attrs = m[2] or m[5], m[4] or m[7]
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        in_link = 0
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in VOID:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
                stack.pop()
            elif stack and stack[-1][0] == "p":
                stack.pop()
            names = [tag]
            for value in _NAMES.findall(attrs or ""):
                names += _WORD.findall("".join(value).lower())
            stack.append((tag, (stack[-1][1] if stack else ()) + tuple(names)))
    if at < len(page):
        parts.append(page[at:])
        linked += (len(page) - at) * (in_link > 0)
    flush()
    return out


def _bucket(name: str) -> int:
    value = 0
    for c in name.encode():
        value = (value * 257 + c + 1) & 0xFFFFFFFF
    return ((value * 2654435761) & 0xFFFFFFFF) >> (32 - FEATURE_BITS)


_known: dict[tuple[str, ...], tuple[int, ...]] = {}


def features(block: tuple[tuple[str, ...], str, float]) -> tuple[int, ...]:
    """Numbers of a block's features: each name around it, the innermost names again, and its text
    by length, links and closing punctuation."""
    names, text, linked = block
    around = _known.get(names)
    if around is None:
        if len(_known) > 50_000:
            _known.clear()
        around = _known[names] = tuple({_bucket("in " + n) for n in names} | {_bucket("at " + n) for n in names[-2:]})
    length = min(7, len(text).bit_length() // 2 * 2)
    return (*around, _bucket(f"length {length}"), _bucket(f"links {round(linked * 2)}"), _bucket(f"stop {text[-1] in '.!?:;'}"))


class Model:
    """Weights of a chain over two labels (0: other, 1: article): ``emit`` per feature, ``move``
    between neighbouring labels."""

    def __init__(self) -> None:
        self.emit = np.zeros((1 << FEATURE_BITS, 2))
        self.move = np.zeros((2, 2))

    def label(self, page: list[tuple[int, ...]]) -> list[int]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        emit, move = self.lead, self.move
        (a00, a01), (a10, a11) = move.tolist()
        zero, one, back = 0.0, 0.0, []
        for k, feats in enumerate(page):
            e = sum(map(emit.__getitem__, feats))
            if not k:
                zero, one = 0.0, e
                continue
            back.append((zero + a00 < one + a10, zero + a01 < one + a11))
            zero, one = max(zero + a00, one + a10), max(zero + a01, one + a11) + e
        out = [int(one > zero)]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]

    @property
    def lead(self) -> list[float]:
        if not hasattr(self, "_lead"):
            self._lead = (self.emit[:, 1] - self.emit[:, 0]).tolist()
        return self._lead


def fit(pages: list[tuple[list[tuple[int, ...]], list[int]]], epochs: int = 12, rate: float = 0.2, decay: float = 1e-3) -> Model:
    """Maximise the likelihood of whole label sequences by gradient steps with per-weight rates; the
    expected counts come from the forward-backward recursions."""
    model, order = Model(), list(range(len(pages)))
    seen_emit, seen_move = np.full(model.emit.shape, 1e-6), np.full((2, 2), 1e-6)
    rng = random.Random(5)
    for _ in range(epochs):
        rng.shuffle(order)
        for k in order:
            page, truth = pages[k]
            n = len(page)
            if not n:
                continue
            scores = np.array([model.emit[list(f)].sum(0) for f in page])
            forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
            forward[0] = scores[0]
            for i in range(1, n):
                forward[i] = np.logaddexp.reduce(forward[i - 1][:, None] + model.move, 0) + scores[i]
            for i in range(n - 2, -1, -1):
                backward[i] = np.logaddexp.reduce(model.move + scores[i + 1] + backward[i + 1], 1)
            total = np.logaddexp.reduce(forward[-1])
            off = -np.exp(forward + backward - total)
            off[np.arange(n), truth] += 1
            moves = np.zeros((2, 2))
            for i in range(1, n):
                moves -= np.exp(forward[i - 1][:, None] + model.move + scores[i] + backward[i] - total)
                moves[truth[i - 1], truth[i]] += 1
            ids = np.concatenate([np.array(f) for f in page])
            rows, where = np.unique(ids, return_inverse=True)
            grad = np.zeros((len(rows), 2))
            np.add.at(grad, where, np.repeat(off, [len(f) for f in page], axis=0))
            grad -= decay * model.emit[rows]
            seen_emit[rows] += grad**2
            model.emit[rows] += rate * grad / np.sqrt(seen_emit[rows])
            seen_move += moves**2
            model.move += rate * moves / np.sqrt(seen_move)
    return model


# Layouts of the labelled pages: elements that hold an article, and elements that don't wherever
# they stand, within the article too.
ARTICLE = (
    "article", "main", 'div class="content"', 'div class="article-body"', 'div id="post"', 'section class="entry-content"',
    'div class="story text"', 'main id="main-content"', 'div role="main"', 'td class="body"', 'article class="post"',
)
OTHER = (
    "nav", "header", "footer", "aside", "form", 'div class="ad"', 'div class="ads banner"', 'div class="advert"',
    'div class="sponsored promo"', 'div id="menu"', 'ul class="menu nav"', 'div class="sidebar"', 'div class="widget"',
    'div class="cookie-notice"', 'div id="cookie-banner"', 'div class="notice"', 'div class="consent"', 'div class="newsletter subscribe"',
    'div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div class="comment"', 'article class="comment"',
    'div class="reply responses"', 'div class="related"', 'div class="share social"', 'div class="breadcrumb"', 'div class="footer"',
    'div class="header"', 'div class="login"', 'section class="discussion"', 'div class="popup modal"', 'div role="navigation"',
    'div role="banner"', 'div role="contentinfo"', 'div role="complementary"', 'aside class="sidebar"', 'div class="copyright legal"',
)


def labelled_pages(texts: list[str], count: int = 500, seed: int = 3) -> Iterator[tuple[list[tuple[int, ...]], list[int]]]:
    """Pages whose labels are known because they are put together here: blocks of real text set
    into varied layouts. Article text ends with a mark that is taken off again."""
    rng, mark = random.Random(seed), "\x02"
    texts = texts or ["Some text."]

    def prose(end: str) -> str:
        text = html.escape(rng.choice(texts))
        tag = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "div", "td", "pre"])
        return f"<{tag}>{text}{end}</{tag}>"

    def other() -> str:
        kind = rng.choice(OTHER)
        tag = kind.split()[0]
        if rng.random() < 0.5:
            inner = "".join(f"<li><a href=x>{html.escape(rng.choice(texts)[: rng.randint(3, 30)])}</a></li>" for _ in range(rng.randint(1, 6)))
        else:
            inner = "".join(prose("") for _ in range(rng.randint(1, 4))) if rng.random() < 0.6 else html.escape(rng.choice(texts))
        return f"<{kind}>{inner}</{tag}>"

    for _ in range(count):
        kind = rng.choice(ARTICLE)
        body = [f"<h1>{html.escape(rng.choice(texts)[:60])}{mark}</h1>"] * (rng.random() < 0.8)
        for _ in range(rng.randint(1, 12)):
            body.append(prose(mark))
            if rng.random() < 0.15:
                body.append(other())
        if rng.random() < 0.3:
            body.append(html.escape(rng.choice(texts)) + mark)
        wrap = rng.choice(["", "div", 'div class="page wrapper"', 'div id="container"'])
        page = "".join([
            f"<html><head><title>{html.escape(rng.choice(texts)[:60])}</title></head><body>", f"<{wrap}>" if wrap else "",
            *[other() for _ in range(rng.randint(0, 4))], f"<{kind}>", *body, f"</{kind.split()[0]}>",
            *[other() for _ in range(rng.randint(0, 4))], "</body></html>",
        ])
        found = blocks(page)
        clean = [(names, text.rstrip(mark + " ") or "-", linked) for names, text, linked in found]
        yield [features(b) for b in clean], [int(text.endswith(mark)) for _, text, _ in found]


def train(pages: DataFrame, rows: int = 200) -> Model:
    """Fit on labelled pages made from the text blocks of at most ``rows`` pages, taken by a hash of
    their ids."""
    some = some_rows(pages.where(F.length("html").between(1, 50_000)).select("page_id", "html"), "page_id", rows)
    texts = sorted({text for r in some.collect() for _, text, _ in blocks(r["html"]) if "\x02" not in text})
    return fit(list(labelled_pages(texts)))


def main_text(page: str | None, model: Model) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there are none."""
    found = blocks(page or "")
    if not found:
        return ""
    return "\n\n".join(text for (_, text, _), keep in zip(found, model.label([features(b) for b in found])) if keep)


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every page. Null html
    is empty; an empty table gives an empty result; repeated rows are each extracted."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(h.as_py(), model) for h in b.column("html")]
            yield pa.RecordBatch.from_arrays(
                [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(run, schema)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return extract(pages, train(pages))
