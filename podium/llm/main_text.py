"""The main text of web pages, as the best-scoring stretch of each page.

A page is a sequence of words and tags. Words score one each and tags score
below zero, each kind by a weight of its own; the article is the stretch with
the highest sum, which one pass over the page finds. The weights are learned
from pages that mark their article up with an ``article`` element: whenever the
best stretch isn't the marked one, the weights move towards it.

What never belongs to an article, such as menus, forms, adverts and reader
comments, is told by its element or by the words in its ``class``, ``id`` and
``role``. It is left out wherever it stands, and its words score nothing.

Defined results: a null or empty page has an empty text; repeated rows are
extracted one by one; an empty table gives an empty result. Unclosed elements,
comments and quotes end where a browser would end them or with the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.tables import bounded_sample

# Labelled pages that the weights are learned from, and passes over them.
TRAINING_PAGES, PASSES = 400, 3
# What a tag scores before anything is learned about its kind, and the most it can score after.
FIRST_WEIGHT, HIGHEST = -0.1, -0.01
# Lists of links hold few words besides, and what is known to be outside an article scores too low to be bridged.
KNOWN = {"a": -1.0, "outside": -50.0}
# Tags that carry the text of any article, and the least they can score, so that a short last paragraph stays.
TEXT_TAGS, TEXT_LOWEST = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol blockquote pre".split()), -0.2

# Comments, elements without text of the page, tags, and declarations.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>script|style|noscript|template|title|textarea|iframe|svg|math|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?:(?P<attributes>[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|[^>]*>)
    |[!?/][^>]*>)""",
    re.S | re.X | re.I,
)
HINTS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements within a line of text; any other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no part of an article.
OUTSIDE = frozenset("nav footer aside form button select dialog menu head".split())
# Words in a class, id or role that say the same of any element but these few, which hold whole pages.
HINT_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices
    menu nav navbar navigation breadcrumb breadcrumbs pagination pager sidebar aside widget widgets related recommended recommendations trending
    share sharing social comment comments commentlist disqus respond reply replies newsletter subscribe subscription signup login search
    popup modal overlay footer masthead contentinfo complementary""".split()
)
HOLDERS = frozenset("html body main article".split())
# Tags of these end whatever is still open inside their parent.
CLOSING = frozenset("html body main article section div header footer nav aside form table tr td th ul ol dl li blockquote figure".split())


def outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of an article. A page's header is, an article's isn't."""
    if name in OUTSIDE or name == "header" and not in_article:
        return True
    if not attributes:
        return False
    if HIDDEN.search(attributes):
        return True
    words = " ".join(filter(None, (v for found in HINTS.findall(attributes) for v in found))).lower()
    hints = not HINT_WORDS.isdisjoint(re.split(r"[^a-z]+", words))
    return hints and (name not in HOLDERS or name == "article" and "comment" in words)


class LeftOut:
    """Follows the tags of a page and tells which of them belong to an element that is no part of an article."""

    def __init__(self) -> None:
        self.name, self.inside = "", Counter()

    def holds(self, name: str, ends: bool, attributes: str, in_article: bool) -> bool:
        """Whether the next tag, its own end tag included, belongs to an element to leave out."""
        if self.name:
            if name in VOID or self._stays(name, ends, attributes):
                return True
            closed = ends and name == self.name
            self.name = ""
            if closed:
                return True
        if ends or name in VOID or not outside(name, attributes, in_article):
            return False
        self.name, self.inside = name, Counter()
        return True

    def _stays(self, name: str, ends: bool, attributes: str) -> bool:
        if not ends:
            # An article or a main heading shows that the words in the element's class meant something else.
            if name in ("article", "main", "h1") and self.name not in OUTSIDE and not outside(name, attributes, True):
                return False
            # The next paragraph or item ends one that was left open.
            if self.name == "p" and name not in INLINE or self.name == "li" == name and not self.inside["ul"] + self.inside["ol"]:
                return False
            self.inside[name] += 1
            return True
        if self.inside[name]:
            self.inside[name] -= 1
            return True
        return name != self.name and name not in CLOSING


class Block:
    """A paragraph, heading or the like: its text, the tags within, those since the block before, and whether an article element holds it."""

    __slots__ = ("text", "within", "before", "marked")

    def __init__(self, text: str, within: Counter, before: Counter, marked: bool) -> None:
        self.text, self.within, self.before, self.marked = text, within, before, marked


def blocks(page: str, everything: bool = False) -> list[Block]:
    """The blocks of a page in order. With ``everything``, those that are no part of an article are there too, between tags named ``outside``."""
    found: list[Block] = []
    parts: list[str] = []
    within, between = Counter(), Counter()
    articles = at = 0
    left_out = LeftOut()

    def finish() -> None:
        nonlocal within, between
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Block(text, within, between, articles > 0))
            within, between = Counter(), Counter()

    for markup in MARKUP.finditer(page):
        before = left_out.name
        if everything or not before:
            parts.append(page[at : markup.start()])
        at = markup.end()
        name, ends = (markup["name"] or "").lower(), bool(markup["end"])
        if not name:
            continue
        held = left_out.holds(name, ends, markup["attributes"] or "", articles > 0)
        if left_out.name != before or held and not before:
            finish()
            between["outside"] += everything
        if held and not everything:
            continue
        if name in INLINE:
            within[name] += 1
            if name == "br":
                parts.append(" ")
            continue
        finish()
        if name == "article":
            articles = max(0, articles - 1) if ends else articles + 1
        else:
            between[name] += 1
    if everything or not left_out.name:
        parts.append(page[at:])
    finish()
    return found


def best_stretch(gains: list[float], costs: list[float]) -> tuple[int, int]:
    """First and last of the neighbouring blocks with the highest sum; a cost counts between two blocks of the stretch."""
    best = (0.0, 0, -1)
    total, first = 0.0, 0
    for k, (gain, cost) in enumerate(zip(gains, costs)):
        if total + cost <= 0:
            total, first = 0.0, k
        else:
            total += cost
        total += gain
        if total > best[0]:
            best = (total, first, k)
    return best[1], best[2]


def stretch(page: list[Block], weights: dict[str, float]) -> tuple[int, int]:
    score = lambda tags: sum(weights.get(t, FIRST_WEIGHT) * n for t, n in tags.items())
    return best_stretch([b.text.count(" ") + 1 + score(b.within) for b in page], [score(b.before) for b in page])


def learned(pages: list[str]) -> dict[str, float]:
    """Weights of tags, averaged over all steps, from pages with one marked article."""
    examples = []
    for page in pages:
        parts = blocks(page, everything=True)
        marked = [k for k, b in enumerate(parts) if b.marked]
        if marked and marked[-1] - marked[0] + 1 == len(marked):
            examples.append((parts, marked[0], marked[-1]))
    weights: dict[str, float] = defaultdict(lambda: FIRST_WEIGHT, KNOWN)
    sums: Counter = Counter()
    for _ in range(PASSES):
        for parts, first, last in examples:
            guess = stretch(parts, weights)
            if guess != (first, last):
                # Tags of the marked stretch should cost less, those of the guess more.
                step: Counter = Counter()
                for sign, (a, b) in ((1, (first, last)), (-1, guess)):
                    for k in range(a, b + 1):
                        for tag, n in [*parts[k].within.items(), *(parts[k].before.items() if k > a else ())]:
                            step[tag] += sign * n
                for tag, n in step.items():
                    moved = min(HIGHEST, weights[tag] + (n > 0) - (n < 0))
                    weights[tag] = max(TEXT_LOWEST, moved) if tag in TEXT_TAGS else moved
            for tag, weight in weights.items():
                sums[tag] += weight - FIRST_WEIGHT
    return KNOWN | {tag: FIRST_WEIGHT + total / (PASSES * len(examples)) for tag, total in sums.items()}


def fit(pages: DataFrame) -> dict[str, float]:
    """Learn the tags' weights from at most ``TRAINING_PAGES`` different pages with an ``article`` element."""
    labelled = pages.select("html").filter(F.contains("html", F.lit("<article")))
    return learned([r.html for r in bounded_sample(labelled, "html", TRAINING_PAGES).collect()])


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the article, one a line."""
    parts = blocks(page)
    first, last = stretch(parts, weights)
    return "\n".join(b.text for b in parts[first : last + 1])


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
