"""HTML extraction: a recurrent network labels every text block of a page.

A page is read as the sequence of its leaf blocks, each with the tags, classes and ids
above it and its own words.  A bidirectional LSTM reads the sequence, so a block is judged
by everything before and after it, and blocks of the article are joined in page order.

The network is trained on the pages themselves.  Where a page marks its article with
<article> or <main>, blocks inside it are text and others are not, apart from containers in
it that are named as adverts, comments and the like.  If no page marks its article, such
names and tags like <nav> tell the blocks apart on all pages.  Copies of these pages
in other layouts (containers named by class only, with side columns, notices, forms,
adverts and reader comments added) teach it to do without those tags.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from chirpline.llm.text import set_aside
from chirpline.sources.tables import read_table

SAMPLE = 300
#: Of a longer page, so many blocks are learnt from, and of a longer block, so many characters.
SAMPLE_BLOCKS, SAMPLE_CHARS = 80, 10_000
HIDDEN = 16
PATH_INPUTS, WORD_INPUTS = 128, 32
INPUTS = PATH_INPUTS + WORD_INPUTS + 6
STEPS = 500

INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "svg", "select", "textarea", "object", "canvas"}
# Tags that can stand in a head; any other one ends it, since pages may leave out </head> and <body>.
HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}
# Words by which pages name what surrounds an article, and the article itself.
OUTER_TAGS = {"nav", "header", "footer", "aside", "form"}
CONTENT_NAMES = ["post content", "entry content", "story body", "article text", "main content", "page text", "blog entry"]
OTHER_NAMES = [
    "nav menu", "navbar", "breadcrumb", "site header", "top bar", "masthead", "site footer", "copyright", "sidebar", "widget related",
    "cookie notice", "banner consent", "alert notice", "ad", "advert sponsored", "promo", "newsletter signup form", "login form", "search form",
    "comments", "comment list reply", "share social", "popup modal",
]
# Single words of these names that no part of an article would have.
OTHER_WORDS = set("navbar menu breadcrumb masthead copyright sidebar cookie ad ads advert sponsored promo newsletter login comment comments reply popup modal".split())


class _Blocks(HTMLParser):
    """Collects (path, text, linked characters) of every block; a path is the names of the open tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.unseen = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((tuple(name for tag, name in self.open if tag not in INLINE), text, self.linked))
        self.parts, self.linked = [], 0

    def _pop(self) -> None:
        tag = self.open.pop()[0]
        self.unseen -= tag in UNSEEN
        self.links -= tag == "a"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
            if self.open and "p" in (names := [t for t, _ in self.open]) and tag not in VOID:
                while len(self.open) > len(names) - 1 - names[::-1].index("p"):
                    self._pop()
        elif tag == "br":
            self.parts.append(" ")
        names = [t for t, _ in self.open]
        if tag == "body":
            self.open, self.unseen, self.links = [], 0, 0
        elif "head" in names and tag not in HEAD and names[-1] not in HEAD:
            while len(self.open) > names.index("head"):
                self._pop()
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, f"{tag} {named}"))
            self.unseen += tag in UNSEEN
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if any(t == tag for t, _ in self.open):
            while self.open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page in order, however broken its markup is."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed names along a path; the tag and every word of its classes and ids count."""
    row = np.zeros(PATH_INPUTS, np.float32)
    for name in path:
        for word in re.findall(r"[a-z]+|h[1-6]", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()):
            row[crc32(word.encode()) % PATH_INPUTS] = 1
    return row


def inputs(page: list[tuple[tuple[str, ...], str, int]], before: int = 0, after: int = 0) -> np.ndarray:
    """One row per block; ``before`` and ``after`` count the page's blocks around those given."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    for i, (path, text, linked) in enumerate(page):
        words = text.lower().split()
        hashed = np.bincount([crc32(w.encode("utf-8", "surrogatepass")) % WORD_INPUTS for w in words], minlength=WORD_INPUTS)
        rows[i, :PATH_INPUTS] = _path_vector(path)
        rows[i, PATH_INPUTS:-6] = hashed / np.sqrt((hashed**2).sum())
        rows[i, -6:] = (
            np.log1p(len(words)) / 5, min(1, linked / len(text)), text[-1] in ".!?", text.count(",") / len(words),
            (before + i) / (before + len(page) + after), 1 / (1 + before + i),
        )
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block, and its gradients, in numpy."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.p = {"out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
        for way in "fb":
            self.p[f"x{way}"] = rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN))
            self.p[f"h{way}"] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.p[f"b{way}"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states over pages (page, block, unit); a state passes padding unchanged."""
        given = x @ self.p[f"x{way}"] + self.p[f"b{way}"]
        h, c = np.zeros((2, len(x), HIDDEN))
        states, tape = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(x.shape[1]) if way == "f" else range(x.shape[1] - 1, -1, -1):
            gates = given[:, t] + h @ self.p[f"h{way}"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            new = f * c + i * g
            m = mask[:, t, None]
            tape.append((t, h, c, i, f, o, g, new))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            states[:, t] = h
        return states, tape

    def forward(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Logit of every block."""
        states = np.concatenate([self._read(way, x, mask)[0] for way in "fb"], axis=2)
        return states @ self.p["out"] + self.p["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        read = {way: self._read(way, x, mask) for way in "fb"}
        states = np.concatenate([read[way][0] for way in "fb"], axis=2)
        miss = (_sigmoid(states @ self.p["out"] + self.p["bias"]) - y) * mask / mask.sum()
        out = {"out": np.einsum("bth,bt->h", states, miss), "bias": miss.sum(keepdims=True)[0]}
        for n, way in enumerate("fb"):
            to_states = miss[:, :, None] * self.p["out"][n * HIDDEN:(n + 1) * HIDDEN]
            to_given, to_hidden = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros((HIDDEN, 4 * HIDDEN))
            dh, dc = np.zeros((2, len(x), HIDDEN))
            for t, h, c, i, f, o, g, new in reversed(read[way][1]):
                m = mask[:, t, None]
                dh = dh + to_states[:, t]
                top = np.tanh(new)
                dnew = m * (dc + dh * o * (1 - top * top))
                gate = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * top * o * (1 - o), dnew * i * (1 - g * g)], axis=1)
                to_given[:, t] = gate
                to_hidden += h.T @ gate
                dh, dc = (1 - m) * dh + gate @ self.p[f"h{way}"].T, (1 - m) * dc + dnew * f
            out |= {f"x{way}": x.reshape(-1, INPUTS).T @ to_given.reshape(-1, 4 * HIDDEN), f"h{way}": to_hidden, f"b{way}": to_given.sum((0, 1))}
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = STEPS, batch: int = 24, rate: float = 0.01) -> None:
        """Adam on random batches of pages."""
        rng = np.random.default_rng(7)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(pages), batch)
            x, mask = padded([pages[i] for i in chosen])
            y = np.zeros(mask.shape)
            for row, i in zip(y, chosen):
                row[:len(labels[i])] = labels[i]
            for k, g in self.gradients(x, mask, y).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.p[k] = self.p[k] - rate * (1 - 0.9 * step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def extract(self, pages: list[list[tuple[tuple[str, ...], str, int]]]) -> list[str]:
        """The article of each page: its blocks labelled as text, one per line."""
        texts = [""] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        at = 0
        while at < len(order):
            # Pages of similar length go together, fewer of them the longer they are.
            some = order[at:at + max(1, 4000 // len(pages[order[at]]))][:128]
            some = [i for i in some if len(pages[i]) <= 2 * len(pages[some[0]]) + 8]
            at += len(some)
            for i, logits in zip(some, self.forward(*padded([inputs(pages[i]) for i in some]))):
                texts[i] = "\n".join(text for (_, text, _), logit in zip(pages[i], logits) if logit > 0)
        return texts


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2])
    for i, page in enumerate(pages):
        x[i, :len(page)], mask[i, :len(page)] = page, 1
    return x, mask


def _tag(name: str) -> str:
    return name.split(" ", 1)[0]


def _is_other(path: tuple[str, ...]) -> bool:
    """Whether a container's tag or name says that it does not belong to an article."""
    return any(_tag(n) in OUTER_TAGS or not OTHER_WORDS.isdisjoint(re.findall("[a-z]+", n.lower())) for n in path)


def marked_blocks(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray | None:
    """1 for blocks of the page's <article> or <main>, 0 for others; None if it has neither."""
    y = np.zeros(len(page))
    for i, (path, _, _) in enumerate(page):
        at = next((k for k, n in enumerate(path) if _tag(n) in ("article", "main")), None)
        y[i] = at is not None and not any(_tag(n) in OUTER_TAGS for n in path[:at]) and not _is_other(path[at + 1:])
    return y if y.any() else None


def named_blocks(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray | None:
    """0 for blocks in containers named as something else than an article, 1 for others; None if all are alike."""
    y = np.array([not _is_other(path) for path, _, _ in page], float)
    return y if y.any() and not y.all() else None


def other_layout(page: list, y: np.ndarray, spare: list[str], rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """The page with other containers, and with blocks added that do not belong to its article."""
    pick = lambda names: names[rng.integers(len(names))]
    content = (pick(["div", "section", "article", "main", "div"]) + " " + pick(CONTENT_NAMES),)
    outer = (pick(["div wrapper", "div container", "div page", "div layout"]),)
    renamed: dict[tuple[str, ...], tuple[str, ...]] = {}
    out, labels = [], []

    def add_other(inside: tuple[str, ...]) -> None:
        name = inside + (pick(["div", "section", "aside", "ul", "form", "div"]) + " " + pick(OTHER_NAMES),)
        for _ in range(rng.integers(1, 4)):
            text = pick(spare)
            out.append((name + (pick(["p", "li", "div", "span", "h3", "label"]),), text, int(len(text) * (rng.random() < 0.3))))
            labels.append(0.0)

    for (path, text, linked), label in zip(page, y):
        if rng.random() < 0.08:
            add_other(outer + (content if rng.random() < 0.5 else ()))
        if label:
            last = pick(["h1", "h2", "h3"]) if path[-1].startswith("h1") else pick(["p"] * 9 + ["li", "blockquote", "pre", "td"])
            path = outer + content + (last,)
        elif rng.random() < 0.7:
            path = renamed.setdefault(path[:1], outer + (pick(["div", "ul", "section", "aside"]) + " " + pick(OTHER_NAMES),)) + path[-1:]
        out.append((path, text, linked))
        labels.append(label)
    add_other(outer)
    return out, np.array(labels)


def part_to_learn(page: list, y: np.ndarray, seed: int) -> tuple[list, list[float], int, int]:
    """The page's blocks and labels, and how many blocks are before and after them.

    Of a long page they are those around one place where the article begins or ends.
    """
    start = 0
    if len(page) > SAMPLE_BLOCKS:
        rng = np.random.default_rng(seed)
        edge = rng.choice(np.flatnonzero(np.diff(y, prepend=0, append=0)))
        start = int(np.clip(edge - rng.integers(SAMPLE_BLOCKS // 4, 3 * SAMPLE_BLOCKS // 4), 0, len(page) - SAMPLE_BLOCKS))
    some = []
    for path, text, linked in page[start:start + SAMPLE_BLOCKS]:
        short = text if len(text) <= SAMPLE_CHARS else text[:SAMPLE_CHARS // 2] + text[-SAMPLE_CHARS // 2:]
        some.append((path, short, linked * len(short) // len(text)))
    return some, y[start:start + SAMPLE_BLOCKS].tolist(), start, len(page) - start - len(some)


def _draw(label: Callable[[list], np.ndarray | None]):
    """Of the pages whose blocks ``label`` can tell apart, the ``SAMPLE`` with the smallest hashes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, str] = {}
        for batch in batches:
            for key, html in zip(batch["key"], batch["html"]):
                if key in found or len(found) == SAMPLE and key > max(found):
                    continue
                page = blocks(html)
                if (y := label(page)) is not None:
                    found[key] = json.dumps(part_to_learn(page, y, key % 2**32))
                    if len(found) > SAMPLE:
                        del found[max(found)]
        if found:
            yield pd.DataFrame({"key": list(found), "page": list(found.values())})
    return run


def fit_labeller(pages: DataFrame) -> BlockLabeller:
    """Train on up to ``SAMPLE`` different pages that mark their article, drawn by a hash, each in three layouts.

    If no page does, the names of containers mark it.  If these tell nothing either, the
    network stays untrained and keeps every block.
    """
    def drawn(some: DataFrame, label: Callable[[list], np.ndarray | None]) -> list:
        keyed = some.select(F.xxhash64("html").alias("key"), "html").mapInPandas(_draw(label), "key long, page string")
        return keyed.groupBy("key").agg(F.min("page").alias("page")).orderBy("key").limit(SAMPLE).collect()

    found = []
    for row in drawn(pages.where(F.col("html").rlike("(?i)<(article|main)")), marked_blocks) or drawn(pages, named_blocks):
        page, y, before, after = json.loads(row["page"])
        found.append(([(tuple(path), text, linked) for path, text, linked in page], np.array(y), before, after))
    model = BlockLabeller()
    if not found:
        model.p["out"][:], model.p["bias"][:] = 0, 1
        return model
    rng = np.random.default_rng(1)
    spare = [text for page, *_ in found for _, text, _ in page]
    found += [(*other_layout(page, y, spare, rng), before, after) for page, y, before, after in found for _ in range(2)]
    model.fit([inputs(page, before, after) for page, _, before, after in found], [y for _, y, *_ in found])
    return model


def with_article(df: DataFrame, model: BlockLabeller, html: str = "html", name: str = "article") -> DataFrame:
    """``df`` with the article of each page in column ``html`` as ``name``.

    White space within a block is one space, and blocks are separated by a line break.  A page
    without text, or a null one, gives an empty string.  A column already named ``name`` is replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            texts = []
            for at in range(0, len(pages), 500):
                texts += model.extract([blocks(page) for page in pages.iloc[at:at + 500]])
            yield pd.Series(texts, dtype=object)

    return set_aside(df, extract(F.col(html)).alias("found"), without=name).select("row.*", F.col("found").alias(name))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    found = with_article(pages, fit_labeller(pages), name="text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
