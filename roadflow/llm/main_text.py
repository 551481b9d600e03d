"""Main text of web pages by a tree-structured graphical model over the page's elements.

A page is read into a tree whose leaves are its runs of text. Every node is in one of
three states: nothing below it is main text, all of it is, or both occur. Potentials of two kinds
score the states: those of a node, from its tag, names, place and amount of text, and those of
each parent and child. Sum-product messages, first upward and then downward,
give the probability that a leaf is main text, so a paragraph among reader comments
is judged by what encloses it and not by how it reads.

The potentials are learned from pages in which attributes mark the main text.
All pages of a batch are one forest, and messages pass level by level.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER, MIXED, MAIN = range(3)
# In training pages, elements say with this attribute whether the text below them is "main" or "other".
LABEL = "data-text"
FEATURES = 1 << 16
# Features of fewer nodes in the training pages are ignored.
MIN_NODES = 20

# Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "object", "canvas", "math"}
# Elements that run on within a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base basefont bgsound col embed hr input link meta param source track".split())
# A start tag ends an open element of these before it, up to the nearest of the outer ones.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
            "option": ({"option"}, {"select"}), "body": ({"head"}, set())}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LABEL = re.compile(LABEL + r'="(\w+)"')


class Node:
    """An element or, with ``text``, a run of text; parents come before their children."""

    __slots__ = ("attributes", "linked", "parent", "tag", "text")

    def __init__(self, tag: str, parent: int, attributes: str = "", text: str | None = None, linked: int = 0):
        self.tag, self.parent, self.attributes, self.text, self.linked = tag, parent, attributes, text, linked


class PageReader:
    """Reads one page into nodes, whatever its faults: missing and stray end tags, open comments, loose signs."""

    def __init__(self, html: str):
        self.nodes = [Node("page", -1)]
        self.open = [0]
        self.names: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.links = 0
        self._read(html)
        self.end_block()

    def _read(self, html: str) -> None:
        at, tag, last = 0, _TAG, html.rfind(">")
        while at < len(html):
            sign = html.find("<", at)
            if sign < 0 or sign > last:
                self.add_text(html[at:])
                return
            if sign > at:
                self.add_text(html[at:sign])
            at = sign
            if html.startswith(("<!", "<?"), at) or (html.startswith("</", at) and not html[at + 2 : at + 3].isalpha()):
                mark = "-->" if html.startswith("<!--", at) else ">"
                end = html.find(mark, at + 2)
                at = len(html) if end < 0 else end + len(mark)
                continue
            found = tag.match(html, at)
            if found is None and tag is _TAG:
                # A quote is never closed; from here on, quotes do not count.
                tag = _LOOSE_TAG if _LOOSE_TAG.match(html, at) else tag
                found = tag.match(html, at)
            if found is None:
                self.add_text("<")
                at += 1
                continue
            at = found.end()
            name = found[2].lower()
            if found[1]:
                self.end(name)
            elif name in HIDDEN:
                close = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(html, at)
                at = len(html) if close is None else (html.find(">", close.end()) + 1) or len(html)
            else:
                self.start(name, found[3])

    def add_text(self, raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        self.parts.append(text)
        if self.links:
            self.linked += len(text)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.nodes.append(Node("text", self.open[-1], text=text, linked=self.linked))
        self.parts, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name in INLINE:
            if name == "a":
                self.links = 1
            elif name == "br":
                self.parts.append(" ")
            return
        self.end_block()
        self.links = 0
        if name in VOID:
            return
        if self.nodes[self.open[-1]].tag == "p":
            self.close(1)
        ended, outer = SIBLINGS.get(name, ((), ()))
        if any(self.names[n] for n in ended):
            for depth, i in enumerate(reversed(self.open), 1):
                if self.nodes[i].tag in ended:
                    self.close(depth)
                    break
                if self.nodes[i].tag in outer:
                    break
        self.nodes.append(Node(name, self.open[-1], attributes))
        self.open.append(len(self.nodes) - 1)
        self.names[name] += 1

    def end(self, name: str) -> None:
        if name in INLINE:
            if name == "a":
                self.links = 0
            return
        self.end_block()
        if self.names[name]:
            self.close(next(d for d, i in enumerate(reversed(self.open), 1) if self.nodes[i].tag == name))

    def close(self, depth: int) -> None:
        for i in self.open[-depth:]:
            self.names[self.nodes[i].tag] -= 1
        del self.open[-depth:]


@functools.lru_cache(1 << 16)
def _column(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


def _scale(n: float) -> int:
    return int(np.log2(n + 1))


class Forest(NamedTuple):
    """Pages as one forest: only nodes with text below them, parents before children."""

    parent: np.ndarray
    leaf: np.ndarray
    levels: list[np.ndarray]
    feature_node: np.ndarray
    feature: np.ndarray
    nodes: list[Node]
    page: np.ndarray


def forest(pages: Iterable[str | None]) -> Forest:
    parents, leaves, depths, owners, features, kept, numbers = [], [], [], [], [], [], []
    for number, html in enumerate(pages):
        nodes = PageReader(html or "").nodes
        chars, linked = [len(n.text or "") for n in nodes], [n.linked for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            chars[nodes[i].parent] += chars[i]
            linked[nodes[i].parent] += linked[i]
        place, seen = {}, 0
        for i, node in enumerate(nodes):
            if not chars[i]:
                continue
            own = place[i] = len(kept)
            kept.append(node)
            parents.append(place[node.parent] if i else -1)
            depths.append(depths[parents[-1]] + 1 if i else 0)
            leaves.append(node.text is not None)
            numbers.append(number)
            found = [node.tag, f"{node.tag} links {round(4 * linked[i] / chars[i])}",
                     f"{leaves[-1]} size {min(_scale(chars[i]), 12)}", f"{leaves[-1]} place {4 * seen // chars[0]}"]
            if node.text is None:
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(node.attributes))
                found += [f"named {w.lower()}" for w in set(_NAME_WORD.findall(names))]
                found.append(f"{node.tag} share {4 * chars[i] // chars[0]}")
            else:
                seen += chars[i]
                if len(node.text) <= 80:
                    found += [f"word {w.lower()}" for w in set(re.findall(r"[^\W\d_]+|©", node.text)[:8])]
            owners += [own] * len(found)
            features += map(_column, found)
    depth = np.array(depths, np.int64)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(depth) else []
    return Forest(np.array(parents, np.int64), np.array(leaves, bool), levels, np.array(owners, np.int64),
                  np.array(features, np.int64), kept, np.array(numbers, np.int64))


# By what the states mean, all that lies below a node without main text, or with nothing else, shares its state.
_RULES = np.full((2, 3, 3), 0.0)
_RULES[:, [OTHER, OTHER, MAIN, MAIN], [MIXED, MAIN, OTHER, MIXED]] = -8


class PageModel(NamedTuple):
    """Log potentials: of a node's features in each state, and of parent and child states for elements and text."""

    feature: np.ndarray
    edge: np.ndarray


def _node_scores(trees: Forest, model: PageModel) -> np.ndarray:
    scores = np.stack([np.bincount(trees.feature_node, model.feature[trees.feature, s], len(trees.parent)) for s in range(3)], 1)
    # A run of text is main text or not.
    scores[trees.leaf, MIXED] = -1e3
    return scores


def _weights(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """exp(scores) divided by the largest of each row, whose logarithm comes second."""
    top = scores.max(1, keepdims=True)
    return np.exp(scores - top), top


def sum_product(trees: Forest, scores: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each node's states, and how many edges of each kind are expected to have each pair of states.

    Messages pass up the trees and then down, each level at once.
    """
    factor, kinds = np.exp(edge), [(trees.leaf[level], ~trees.leaf[level]) for level in trees.levels]
    inner, upward, pairs = scores.copy(), np.zeros_like(scores), np.zeros((2, 3, 3))
    for level, (leaf, _) in zip(reversed(trees.levels[1:]), reversed(kinds[1:]), strict=True):
        own, top = _weights(inner[level])
        upward[level] = np.log(np.where(leaf[:, None], own @ factor[1].T, own @ factor[0].T)) + top
        np.add.at(inner, trees.parent[level], upward[level])
    whole = inner.copy()
    for level, (leaf, element) in zip(trees.levels[1:], kinds[1:], strict=True):
        above, _ = _weights(whole[trees.parent[level]] - upward[level])
        own, _ = _weights(inner[level])
        below = np.where(leaf[:, None], above @ factor[1], above @ factor[0])
        whole[level] = inner[level] + np.log(below)
        above /= (below * own).sum(1, keepdims=True)
        for kind, chosen in enumerate((element, leaf)):
            pairs[kind] += factor[kind] * (above[chosen].T @ own[chosen])
    if len(whole):
        whole = _weights(whole)[0]
        whole /= whole.sum(1, keepdims=True)
    return whole, pairs


def labelled_states(trees: Forest) -> np.ndarray:
    """The state of every node, from the nearest label at or above each text; unlabelled text is not main text."""
    label, below = np.zeros(len(trees.parent), bool), np.zeros((len(trees.parent), 2), bool)
    for i, node in enumerate(trees.nodes):
        own = _LABEL.search(node.attributes)
        label[i] = own[1] == "main" if own else trees.parent[i] >= 0 and label[trees.parent[i]]
    for i in range(len(trees.parent) - 1, -1, -1):
        if trees.leaf[i]:
            below[i, int(label[i])] = True
        if trees.parent[i] >= 0:
            below[trees.parent[i]] |= below[i]
    return np.where(below.all(1), MIXED, np.where(below[:, 1], MAIN, OTHER))


def train_page_model(pages: Iterable[str], turns: int = 120, rate: float = 0.15, decay: float = 1e-4) -> PageModel:
    """Potentials that make the labels of ``pages`` likeliest, by gradient ascent on whole trees.

    Labels are attributes named ``LABEL``. Some hundred pages of different design are
    enough; the model has a fixed size.
    """
    trees = forest(pages)
    counts = np.bincount(trees.feature, minlength=FEATURES)
    columns = np.flatnonzero(counts >= MIN_NODES)
    place = np.full(FEATURES, len(columns))
    place[columns] = np.arange(len(columns))
    known = place[trees.feature] < len(columns)
    trees = trees._replace(feature_node=trees.feature_node[known], feature=place[trees.feature[known]])
    states, nodes = labelled_states(trees), np.arange(len(trees.parent))
    given = np.zeros((len(nodes), 3))
    given[nodes, states] = 1
    below = np.flatnonzero(trees.parent >= 0)
    seen = np.zeros((2, 3, 3))
    np.add.at(seen, (trees.leaf[below].astype(int), states[trees.parent[below]], states[below]), 1)
    values = [np.zeros((len(columns), 3)), _RULES.copy()]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for turn in range(1, turns + 1):
        model = PageModel(*values)
        found, pairs = sum_product(trees, _node_scores(trees, model), model.edge)
        off = (given - found)[trees.feature_node]
        by_feature = np.stack([np.bincount(trees.feature, off[:, s], len(columns)) for s in range(3)], 1)
        for value, (mean, square), slope in zip(values, moments, (by_feature, seen - pairs), strict=True):
            slope = slope / len(nodes) - decay * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    table = np.zeros((FEATURES, 3))
    table[columns] = values[0]
    return PageModel(table, values[1])


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """Main text of each page: its blocks in page order, with an empty line between them."""
    trees = forest(pages)
    chance = sum_product(trees, _node_scores(trees, model), model.edge)[0][:, MAIN]
    blocks: list[list[str]] = [[] for _ in pages]
    for i in np.flatnonzero(trees.leaf & (chance >= 0.5)).tolist():
        blocks[trees.page[i]].append(trees.nodes[i].text)
    return ["\n\n".join(b) for b in blocks]


PAGES_AT_ONCE = 256


def extract_main_text(pages: DataFrame, model: PageModel, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page's whole HTML; null and empty pages have an empty text.

    A column already named ``out_col`` is replaced. All other columns and repeated rows stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series([t for at in range(0, len(texts), PAGES_AT_ONCE)
                             for t in main_texts(texts[at : at + PAGES_AT_ONCE], shared.value)], dtype=object)

    return pages.withColumn(out_col, extract(html_col))
