"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is split into leaf blocks: runs of text that no block-level tag
interrupts. Each block is described by the tags, classes and ids around it and by
its own text. The field scores every block and every change between neighbours;
Viterbi decoding gives the best sequence of "main" and "other" for the page.

The field is trained on labelled pages. `labelled_pages` composes them from page
parts whose role is known, in many arrangements; pages labelled by hand can be
used as well. Training is small, repeatable and runs once per job.

A null or empty page has no text. Repeated rows get equal texts. An empty table
gives an empty result.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentgrid.sources.tables import read_table

TRAINING_PAGES = 500

_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b(?:(?<=svg)[^>]*/>|[^>]*>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_PEERS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def leaf_blocks(page: str) -> list[tuple[str, frozenset[str], int]]:
    """Text, surrounding tags and names, and number of linked characters of each leaf block, in page order."""
    blocks: list[tuple[str, frozenset[str], int]] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    texts: list[str] = []
    links = linked = 0

    def close_block() -> None:
        nonlocal texts, linked
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                blocks.append((text, stack[-1][1], linked))
        texts, linked = [], 0

    def close_tag(names: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    for part in _PART.finditer(page):
        if (text := part["text"]) is not None:
            texts.append(text)
            linked += len(text) if links else 0
        elif part["tag"]:
            tag, ends = part["tag"].lower(), bool(part["end"])
            if tag == "a":
                links = 0 if ends else 1
            if tag in _INLINE:
                continue
            close_block()
            if ends:
                close_tag({tag})
            elif tag not in _VOID:
                if tag in _ENDS_P:
                    close_tag({"p"}, _ENDS_P)
                elif tag in _CLOSED_BY_PEERS:
                    close_tag(_CLOSED_BY_PEERS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
                names = {f"in:{tag}"}
                for found in _NAME.findall(part["attributes"]):
                    names.update(f"name:{word}" for word in _WORD.findall("".join(found).lower()))
                stack.append((tag, stack[-1][1] | names))
        elif part["raw"]:
            close_block()
    close_block()
    return blocks


def features(text: str, around: frozenset[str], linked: int) -> list[str]:
    """What the field sees of a block."""
    words = text.count(" ") + 1
    own = ["any", f"words:{min(words.bit_length(), 6)}", f"linked:{min(4 * linked // len(text), 3)}"]
    if text[-1] in ".!?\"'»”":
        own.append("sentence")
    if "©" in text or "(c)" in text.lower():
        own.append("copyright")
    return [*own, *around]


class Field:
    """A trained field: weights of features for "main", and of the label changes."""

    def __init__(self, weights: dict[str, float], changes: np.ndarray):
        self.weights, self.changes = weights, changes.tolist()

    def main_blocks(self, page: str) -> list[str]:
        """Texts of the blocks on the best label path that are labelled "main"."""
        blocks = leaf_blocks(page)
        weights, ((stay0, enter), (leave, stay1)) = self.weights, self.changes
        other, main, back = 0.0, 0.0, []
        for text, around, linked in blocks:
            score = sum(weights.get(f, 0.0) for f in features(text, around, linked))
            if not back:
                back.append((0, 1))
                main = score
                continue
            back.append((int(main + leave > other + stay0), int(main + stay1 >= other + enter)))
            other, main = max(other + stay0, main + leave), max(main + stay1, other + enter) + score
        label, chosen = int(main > other), []
        for (text, _, _), before in zip(reversed(blocks), reversed(back)):
            if label:
                chosen.append(text)
            label = before[label]
        return chosen[::-1]


def train_field(pages: list[list[tuple[list[str], int]]], steps: int = 120, penalty: float = 0.002) -> Field:
    """Fit the field to pages given as the features and the label (1 for main) of each block.

    Gradient ascent on the likelihood of the label sequences; forward and
    backward sums run over all pages side by side.
    """
    names = {name: i for i, name in enumerate(sorted({f for page in pages for fs, _ in page for f in fs}))}
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        for t, (found, label) in enumerate(page):
            x[i, t, [names[f] for f in found]] = 1
            y[i, t], real[i, t] = label, True
    flat = x.reshape(-1, len(names))
    seen_changes = np.zeros((2, 2))
    np.add.at(seen_changes, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    weights, changes = np.zeros(len(names)), np.zeros((2, 2))
    momentum, scale = np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros(real.shape), flat.dot(weights.astype(np.float32)).reshape(real.shape)], -1)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + changes[0], ahead[:, t - 1, 1:] + changes[1]) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            after = (behind[:, t + 1] + scores[:, t + 1])[:, None] + changes
            behind[:, t] = np.where(real[:, t + 1, None], np.logaddexp(after[..., 0], after[..., 1]), 0)
        both = ahead + behind
        total = np.logaddexp(both[..., 0], both[..., 1])
        wrong = np.where(real, y - np.exp(both[..., 1] - total), 0).astype(np.float32)
        pairs = ahead[:, :-1, :, None] + changes + (scores + behind)[:, 1:, None, :] - total[:, 1:, None, None]
        slope = np.concatenate([wrong.ravel().dot(flat), (seen_changes - np.exp(pairs)[real[:, 1:]].sum(0)).ravel()]) / len(pages)
        slope -= penalty * np.concatenate([weights, changes.ravel()])
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        move = 0.2 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        weights, changes = weights + move[:-4], changes + move[-4:].reshape(2, 2)
    return Field({name: float(weights[i]) for name, i in names.items()}, changes)


# Page parts for training: opening tags of places that hold main text, and of places that don't.
MAIN_PLACES = [
    "<article>", "<article class='post'>", "<main>", "<main><article>", "<div class='content'>", "<div id='content'>", "<div id='main'>",
    "<div class='article-body'>", "<div class='post-content'>", "<div class='entry-content'>", "<section class='story'>", "<div>",
    "<div class='text'>", "<td class='body'>", "<section>", "<div role='main'>",
]
OTHER_PLACES = {
    "menu": ["<nav>", "<nav class='menu'>", "<ul class='menu'>", "<div class='navigation'>", "<div id='nav'>", "<div class='breadcrumbs'>", "<div role='navigation'>"],
    "header": ["<header>", "<div class='header'>", "<div id='header'>", "<div class='banner'>", "<header class='site-header'>"],
    "footer": ["<footer>", "<div class='footer'>", "<div id='footer'>", "<footer class='site-footer'>"],
    "side": ["<aside>", "<div class='sidebar'>", "<div id='sidebar'>", "<div class='related'>", "<section class='related-links'>", "<aside class='widget'>", "<div class='share social'>"],
    "notice": ["<div class='cookie-notice'>", "<div class='cookie'>", "<div id='consent'>", "<div class='notice'>", "<div class='alert'>", "<div class='popup modal'>", "<div class='disclaimer'>", "<div role='alert'>"],
    "advert": ["<div class='ad'>", "<div class='ads'>", "<div class='advert'>", "<div class='advertisement'>", "<div class='sponsored'>", "<div id='promo'>", "<aside class='ad'>"],
    "form": ["<form>", "<form class='search'>", "<div class='newsletter'><form>", "<form id='subscribe'>", "<div class='login'><form>"],
    "comments": ["<section class='comments'>", "<div id='comments'>", "<div class='comment'>", "<ol class='comment-list'>", "<div class='user-comments'>", "<section id='responses'>", "<div class='replies'>"],
}


def labelled_pages(n: int = TRAINING_PAGES, seed: int = 6) -> Iterator[list[tuple[str, int]]]:
    """Made-up pages as pieces of HTML with their label: 1 where the text in them is main text."""
    pick = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 9))) for _ in range(pick.randint(low, high)))

    def closing(opening: str) -> str:
        return "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))

    def paragraph() -> str:
        text = words(1, 90).capitalize() + pick.choice(".....!?:")
        kind = pick.random()
        if kind < 0.75:
            return f"<p>{text}</p>"
        return pick.choice([f"<h2>{words(1, 8)}</h2>", f"<ul><li>{text}</li><li>{words(1, 15)}</li></ul>", f"<blockquote>{text}</blockquote>",
                            f"<p><a href='x'>{words(1, 5)}</a> {text}</p>", f"<div>{text}</div>", f"<table><tr><td>{words(1, 4)}</td></tr></table>",
                            f"<pre>{text}</pre>", f"<figure><figcaption>{text}</figcaption></figure>"])

    def other(kind: str) -> tuple[str, int]:
        opening = pick.choice(OTHER_PLACES[kind])
        if kind == "menu" or kind in ("header", "footer", "side") and pick.random() < 0.5:
            inside = "<ul>" + "".join(f"<li><a href='x'>{words(1, 3)}</a></li>" for _ in range(pick.randint(2, 6))) + "</ul>"
        elif kind == "form":
            inside = f"<label>{words(1, 6)}</label><input><button>{words(1, 2)}</button><p>{words(3, 20)}.</p>"
        elif kind == "footer":
            inside = pick.choice(["&copy; ", "", "© "]) + words(3, 20) + "."
        else:
            inside = pick.choice([words(2, 40).capitalize() + ".", "".join(f"<p>{words(3, 50).capitalize()}.</p>" for _ in range(pick.randint(1, 4)))])
        return opening + inside + closing(opening), 0

    for _ in range(n):
        place = pick.choice(MAIN_PLACES)
        before = [other(k) for k in ("notice", "header", "menu", "advert", "side") if pick.random() < 0.5]
        after = [other(k) for k in ("comments", "side", "advert", "form", "notice", "footer") if pick.random() < 0.5]
        pick.shuffle(before)
        body = [(place + (f"<h1>{words(2, 10)}</h1>" if pick.random() < 0.8 else ""), 1)]
        for _ in range(pick.randint(1, 9)):
            body.append((paragraph(), 1))
            if pick.random() < 0.12:
                body.append(other(pick.choice(["advert", "side", "form", "notice", "comments"])))
        if pick.random() < 0.2:
            body.append(other("comments"))
        yield [("<html><body>", 0), *before, *body, (closing(place), 0), *after, ("</body></html>", 0)]


def labelled_blocks(page: list[tuple[str, int]]) -> list[tuple[list[str], int]]:
    """Features and label of each leaf block of a labelled page."""
    blocks, labels, source = leaf_blocks("".join(piece for piece, _ in page)), [], ""
    for piece, label in page:
        source += piece
        labels += [label] * (len(leaf_blocks(source)) - len(labels))
    return [(features(*block), label) for block, label in zip(blocks, labels, strict=True)]


@lru_cache
def default_field(pages: int = TRAINING_PAGES) -> Field:
    """The field trained on `pages` labelled pages."""
    return train_field([labelled_blocks(page) for page in labelled_pages(pages)])


def extract_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """`page_id`, `url`, the main `text` and its length `n_chars` for every page."""
    field = field or default_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                part = batch.slice(start, 100)
                texts = [" ".join(field.main_blocks(page.as_py() or "")) for page in part.column("html")]
                yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string()),
                                       "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in the folder's `pages` table."""
    return extract_text(read_table(spark, folder, "pages"))
