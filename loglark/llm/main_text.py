"""Main text of web pages by a linear-chain conditional random field.

A page is the sequence of its text blocks. Each block has features of its
text and of the elements around it: sections such as ``nav``, and the names in
``class``, ``id`` and ``role``. The field learns what every one of them says
about a block, and also how likely each verdict follows the one before, so a
short line amid paragraphs is judged by its neighbours. It is trained on pages
that have an ``article`` or ``main`` element, and on pages written for the
purpose that hold what such pages rarely have. Each page is also learned
without the elements around its blocks, so pages that name nothing are judged
by their text, and once by these elements alone, so odd texts follow them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 200  # pages from the table that the model is trained on
LONGEST = 100_000  # characters of a page that may be in the sample
STEPS = 150

BREAKING = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody "
    "td tfoot th thead tr ul".split()
)
HIDDEN = frozenset("title script style template noscript svg iframe object".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
TYPED = frozenset(("button", "textarea"))  # parts of forms that may stand amid a sentence
FURNITURE = frozenset("nav aside footer form select dialog".split())  # never main text, also inside an article
SECTIONS = FURNITURE | {"article", "main", "header"}

# Parts of names that tell where something stands or how it is laid out, not what it is.
LAYOUT = frozenset(
    "site page main top bottom left right primary secondary global inner outer list item area section wrapper wrap "
    "container box block bar widget link slot row col column".split()
)
TEXT_FEATURES = 15


def _names(attrs: list[tuple[str, str | None]]) -> set[str]:
    """What the attributes call an element, without plural endings and words of layout.

    The rest of a name counts as a whole: ``comment-list`` is ``.comment``, but
    ``comments-open`` and ``no-sidebar`` are neither comments nor a sidebar.
    """
    found = set()
    for name in " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v).split():
        parts = [x[:-1] if len(x) > 3 and x.endswith("s") else x for x in re.split(r"[-_]+", name)]
        found.add("." + "-".join([x for x in parts if x not in LAYOUT] or parts))
    return found


class _Blocks(HTMLParser):
    """Collects text blocks with the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []  # element, with the sections and names of all around it
        self.hidden, self.typed = 0, False
        self.blocks: list[tuple[str, str, frozenset[str], int]] = []  # text, element, all around, characters in links
        self.parts: list[str] = []
        self.linked, self.in_link = 0, 0

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.in_link = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in TYPED:
            self.typed = True
        if tag in BREAKING:
            self.end_block()
            if tag in ("p", "li", "option", "td", "tr") and self.open and self.open[-1][0] == tag:
                self.open.pop()
            elif self.open and self.open[-1][0] == "p":
                self.open.pop()
            if tag not in EMPTY:
                around = self.open[-1][1] if self.open else frozenset()
                named = set() if tag in ("body", "html") else {tag} & SECTIONS | _names(attrs)
                self.open.append((tag, around | named))

    def handle_endtag(self, tag):
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "a":
            self.in_link = 0
        elif tag in TYPED:
            self.typed = False
        if tag in BREAKING:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data):
        if not self.hidden and not self.typed:
            self.parts.append(data)
            self.linked += self.in_link * len(data)

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            tag, around = self.open[-1] if self.open else ("", frozenset())
            self.blocks.append((text, tag, around, self.linked))
        self.parts, self.linked, self.typed = [], 0, False


def blocks(html: str | None) -> list[tuple[str, str, frozenset[str], int]]:
    """Text, element, sections and names of all elements around, and linked characters of each text block of a page."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


class Field:
    """Weights of the features for the verdict ``main``, and scores of each verdict after each other one.

    ``names`` are the sections and names of elements that the field knows; others say nothing.
    """

    def __init__(self, names: set[str]):
        self.names = {x: TEXT_FEATURES + k for k, x in enumerate(sorted(names))}
        self.weights = np.zeros(TEXT_FEATURES + len(names))
        self.follows = np.zeros((2, 2))

    def features(self, page: list[tuple[str, str, frozenset[str], int]], named: bool = True) -> np.ndarray:
        """One row per block; without ``named`` the elements around it are unknown."""
        rows = np.zeros((len(page), len(self.weights)), dtype=np.float32)
        for k, (text, tag, around, linked) in enumerate(page):
            words = text.count(" ") + 1
            rows[k, min(5, words.bit_length() - 1)] = 1
            rows[k, 6] = min(1.0, linked / len(text))
            rows[k, 7] = text[-1] in ".!?:;\"'"
            rows[k, 8] = min(1.0, 5 * sum(map(text.count, ".,;")) / words)
            rows[k, 9] = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            rows[k, 10] = "\N{COPYRIGHT SIGN}" in text
            rows[k, 11], rows[k, 12] = k == 0, k == len(page) - 1
            rows[k, 13], rows[k, 14] = linked > 0, tag == "p"
            if named:
                rows[k, [self.names[x] for x in around if x in self.names]] = 1
        return rows

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = STEPS, rate: float = 0.3) -> Field:
        """Maximise the likelihood of the labels, with a small penalty on large weights (Adam steps)."""
        pages = [x for x in pages if len(x[0])]
        longest = max(len(x) for x, _ in pages)
        size = len(self.weights)
        x = np.concatenate([rows for rows, _ in pages])
        y, there = np.zeros((len(pages), longest), dtype=int), np.zeros((len(pages), longest), dtype=bool)
        for k, (rows, labels) in enumerate(pages):
            y[k, : len(rows)], there[k, : len(rows)] = labels, True
        params, first, second = np.zeros((3, size + 4))
        pairs = there[:, 1:]
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
        target = np.concatenate((y[there] @ x, seen.ravel()))
        score = np.zeros(there.shape)
        for step in range(1, steps + 1):
            score[there] = x @ params[:size]
            main, both = self._marginals(score, params[size:].reshape(2, 2), there)
            slope = (target - np.concatenate((main[there] @ x, both.ravel()))) / there.sum()
            slope -= 1e-4 * params
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            params += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        self.weights, self.follows = params[:size], params[size:].reshape(2, 2)
        return self

    @staticmethod
    def _marginals(score: np.ndarray, follows: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected verdicts per block, and expected transitions, by the forward-backward recursion."""
        own = np.stack([np.zeros_like(score), score], axis=2)
        ahead, after = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, own.shape[1]):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + follows, axis=1) + own[:, t]
            ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
        for t in range(own.shape[1] - 2, -1, -1):
            step = np.logaddexp.reduce(follows + (own[:, t + 1] + after[:, t + 1])[:, None, :], axis=2)
            after[:, t] = np.where(there[:, t + 1, None], step, 0.0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        main = np.exp(ahead[:, :, 1] + after[:, :, 1] - total[:, None]) * there
        joint = ahead[:, :-1, :, None] + follows + (own[:, 1:] + after[:, 1:])[:, :, None, :] - total[:, None, None, None]
        return main, (np.exp(joint) * there[:, 1:, None, None]).sum((0, 1))

    def decode(self, rows: np.ndarray) -> list[bool]:
        """The most probable sequence of verdicts (Viterbi)."""
        (aa, ab), (ba, bb) = self.follows.tolist()
        no, yes, back = 0.0, 0.0, []
        for k, score in enumerate((rows @ self.weights).tolist()):
            if k:
                to_no, to_yes = no + aa < yes + ba, no + ab < yes + bb
                no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb)
                back.append((to_no, to_yes))
            yes += score
        verdicts = [yes > no]
        for step in reversed(back):
            verdicts.append(step[verdicts[-1]])
        return verdicts[::-1] if len(rows) else []


# Made-up pages for training. What the elements around main text and around other text are often called:
MAIN_NAMES = "content article post entry story text body-text entry-content post-content article-body".split()
OTHER_NAMES = (
    "nav navigation menu footer aside sidebar complementary header masthead banner breadcrumb pagination notice cookie "
    "cookie-banner cookie-notice consent ad ads advert advertisement adsbygoogle sponsor sponsored promo promotion comment "
    "comment-body comment-text comment-content reply respond disqus share social related related-post recommended "
    "newsletter subscribe signup form search search-form login-form comment-form copyright".split()
)
_LINE = "The river rose again in the night, and the people of the lower town carried their things uphill."
_SHORT = "Read more"
_TABLE = "Monday | Tuesday | Wednesday | Thursday | Friday | Saturday | Sunday | rain | sun | wind | snow"


def _examples() -> list[tuple[str, list[bool]]]:
    """Pages with the verdict of each of their blocks; every name once beside the main text and once inside it."""
    tags = [(f"<{x}>", f"</{x}>") for x in (*sorted(FURNITURE), "header")]
    found = []
    for k, (start, end) in enumerate([*tags, *((f"<div class='{x}'>", "</div>") for x in OTHER_NAMES)]):
        name = MAIN_NAMES[k % len(MAIN_NAMES)]
        title, text = "<h1>High water</h1>", f"<p>{_LINE}</p><p>{_TABLE}</p><p>{_SHORT}</p><p>{_LINE} {_LINE}</p>"
        other = f"{start}<p>{_SHORT}</p><p>{_LINE} {_LINE}</p><ul><li>{_LINE}</li></ul>{end}"
        found.append((f"{other}<div class='{name}'>{title}{text}</div>", [False] * 3 + [True] * 5))
        if start != "<header>":  # within an article it holds the title
            found.append((f"<article class='{name}'>{title}{text}{other}{text}</article>", [True] * 5 + [False] * 3 + [True] * 4))
    found.append((f"<main><header>{title}<p>{_LINE}</p></header>{text}</main>", [True] * 6))
    return found


def fit(pages: DataFrame, html_column: str = "html", sample: int = SAMPLE) -> Field:
    """Train on the made-up pages and on about ``sample`` pages of the table, as far as they have a main element.

    The pages are chosen by a hash of their markup, so the fit costs the same
    for any table. There the text inside ``article`` and ``main`` is main text,
    except for navigation, forms and the like.
    """
    html = F.col(html_column).cast("string")
    share = min(1.0, sample / max(1, pages.count()))
    chosen = pages.select(html.alias("html")).filter(
        (F.pmod(F.xxhash64("html"), F.lit(1_000_003)) < share * 1_000_003)
        & (F.length("html") <= LONGEST)
        & F.col("html").rlike("(?i)<(article|main)[ >]")
    )
    labelled = [(blocks(x), verdicts) for x, verdicts in _examples()]
    for row in chosen.collect():
        page = blocks(row["html"])
        labelled.append((page, [bool(x[2] & {"article", "main"}) and not x[2] & FURNITURE for x in page]))
    field = Field({x for page, _ in labelled for block in page for x in block[2]})
    rows = []
    for page, verdicts in labelled:
        both, text = field.features(page), field.features(page, named=False)
        rows += [(x, np.array(verdicts)) for x in (both, text, both - text)]
    return field.train(rows)


def main_text(html: Column, field: Field) -> Column:
    """The main text of a column of pages: its blocks in page order, separated by an empty line.

    Character references are decoded and white space within a block becomes
    one space. NULL, empty and text-free pages give an empty text. Scripts,
    styles and comments in the markup never count as text.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        texts = []
        for html in column:
            page = blocks(html.as_py())
            texts.append("\n\n".join(x[0] for x, main in zip(page, field.decode(field.features(page))) if main))
        return pa.array(texts, pa.string())

    return extract(html.cast("string"))
