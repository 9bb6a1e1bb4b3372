"""Main text of web pages, by boosted trees over the nodes of the document tree.

Each element is described by its subtree (text, links, tags per character), the tokens of its tag
and attributes, those of its ancestors and of what is in it, its depth and its siblings. Boosted trees turn this
into log odds of being part of the article. The decoder then picks the best set of elements in
which an element is kept only if its parent is: a subtree goes when the odds of keeping it and
the best of what is in it are against it. The trees are trained on pages drawn from layouts of
known roles (`training_pages`), the same ones each time."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.boosting import BoostedTrees
from lakeloom.llm.words import text_slices

# Comments, declarations, and tags with quoted attributes; and the same where quotes mean nothing.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>", re.S)
UNQUOTED = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([A-Za-z][^\s/<>]*+)([^<>]*+)>", re.S)
MARKUP_START = re.compile("<(?=[!?A-Za-z]|/[A-Za-z])")
ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMED = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
MAYBE_HIDDEN = re.compile(r"hidden|display\s*:\s*none", re.I)
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp", "noframes"}
NO_TEXT = RAW | {"head", "select", "button", "object", "audio", "video", "canvas", "datalist"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li legend main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul caption".split()
)
# An end is implied when one of these starts inside the same kind, up to the given ancestors.
IMPLIED_END = {"li": ({"li"}, {"ul", "ol", "menu"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}), "tr": ({"tr"}, {"table"})}
IMPLIED_END |= dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))

# Tokens of tags and attributes, by the role that pages use them for.
ROLES = {
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs pagination pager tabs toc skip",
    "header": "header masthead banner topbar logo branding hero",
    "footer": "footer copyright legal colophon bottom imprint",
    "sidebar": "aside sidebar complementary widget related recommended trending popular more rail promo newsletter subscribe",
    "notice": "cookie consent notice alert gdpr popup modal overlay dialog disclaimer toast paywall",
    "advert": "ad ads advert advertisement adsbygoogle sponsor sponsored sponsoring promotion dfp outbrain taboola",
    "form": "form search login signup fieldset contact input share social",
    "comments": "comment comments commentlist disqus respond reply replies discussion reader",
    "article": "article main content post entry story body text prose mainentity articlebody blog",
    "text": "p h1 h2 h3 h4 blockquote pre figcaption",
}
# In a class name, these say how the page is laid out (no-sidebar, comments-open), not what the element is.
LAYOUT = set("no not with without has is open closed on off enabled disabled hidden visible left right".split())
ROLE_OF = {token: i for i, tokens in enumerate(ROLES.values()) for token in tokens.split()}
N_ROLES = len(ROLES)


def is_hidden(attributes: str) -> bool:
    """Whether an element's attributes say that it isn't shown. Folded text that a search in the page
    opens (hidden="until-found") is shown."""
    if not MAYBE_HIDDEN.search(attributes):
        return False
    for name, *quoted in NAMED.findall(attributes):
        name, value = name.lower(), "".join(quoted).strip().lower()
        if name == "hidden" and value != "until-found" or name == "aria-hidden" and value == "true" or name == "style" and NOT_SHOWN.search(value):
            return True
    return False


def role_bits(tag: str, attributes: str) -> int:
    """The roles that an element's tag and attributes name."""
    tokens = [tag]
    for quoted in ATTRIBUTE.findall(attributes) if attributes else ():
        for name in "".join(quoted).split():
            words = [w.lower() for w in TOKEN.findall(name)]
            if LAYOUT.isdisjoint(words):
                tokens += words
    bits = 0
    for token in tokens:
        if (role := ROLE_OF.get(token)) is not None:
            bits |= 1 << role
    return bits


class Page:
    """Elements of a page in document order. Of each: tag, role tokens, parent, depth, first and next
    position in the text pieces; pieces are (element, text, break before)."""

    def __init__(self, source: str):
        self.tags, self.roles, self.parents, self.depths, self.starts, self.ends = ["html"], [0], [-1], [0], [0], [0]
        self.pieces: list[tuple[int, str, bool]] = []
        open_, at, silent, new_block = [0], 0, 0, True
        mute = [False]  # whether an element's text is never shown
        self.open_tags = Counter()
        self.markup = MARKUP
        while at <= len(source):
            found = self._next_markup(source, at)
            if not silent and (text := source[at : found.start() if found else len(source)]):
                self.pieces.append((open_[-1], text, new_block))
                new_block = False
            if found is None:
                break
            at = found.end()
            if found[2] is None:
                continue
            tag = found[2].lower()
            if found[1]:
                if self.open_tags[tag] and tag not in ("html", "body"):
                    while True:
                        closed = open_.pop()
                        self.open_tags[self.tags[closed]] -= 1
                        self.ends[closed] = len(self.pieces)
                        silent -= mute[closed]
                        new_block |= self.tags[closed] in BLOCK
                        if self.tags[closed] == tag:
                            break
                new_block |= tag in BLOCK
                continue
            if tag == "html":
                continue
            if tag in BLOCK:
                new_block = True
                silent -= self._close(open_, mute, {"p"}, {"table", "td", "th", "button"})
                if tag in IMPLIED_END:
                    silent -= self._close(open_, mute, *IMPLIED_END[tag])
            if tag == "body":
                silent -= self._close(open_, mute, {"head"}, set())
            if tag in VOID:
                if tag == "br" and not silent:
                    self.pieces.append((open_[-1], " ", False))
                continue
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[\\s/>]", re.I).search(source, at)
                close = source.find(">", end.start()) if end else -1
                at = close + 1 if close >= 0 else len(source) + 1
                continue
            attributes = found[3]
            self.tags.append(tag)
            self.open_tags[tag] += 1
            mute.append(tag in NO_TEXT or is_hidden(attributes))
            # A body's classes tell what is somewhere on the page.
            self.roles.append(0 if tag == "body" else role_bits(tag, attributes))
            self.parents.append(open_[-1])
            self.depths.append(len(open_))
            self.starts.append(len(self.pieces))
            self.ends.append(0)
            open_.append(len(self.tags) - 1)
            silent += mute[-1]
        for i in open_:
            self.ends[i] = len(self.pieces)

    def _next_markup(self, source: str, at: int) -> re.Match | None:
        while start := MARKUP_START.search(source, at):
            found = self.markup.match(source, start.start())
            if found is None and self.markup is MARKUP:
                # A tag or quote that is never closed would be looked for again from every later tag.
                self.markup = UNQUOTED
                found = UNQUOTED.match(source, start.start())
            if found:
                return found
            at = start.end()
        return None

    def _close(self, open_: list[int], mute: list[bool], tags: set[str], until: set[str]) -> int:
        """Close the innermost open element of `tags` and what is open in it, unless one of `until`
        comes first. Returns how many mute elements that ended."""
        if not any(self.open_tags[tag] for tag in tags):
            return 0
        for place in range(len(open_) - 1, 0, -1):
            tag = self.tags[open_[place]]
            if tag in until:
                break
            if tag in tags:
                closed = open_[place:]
                for i in closed:
                    self.ends[i] = len(self.pieces)
                    self.open_tags[self.tags[i]] -= 1
                del open_[place:]
                return sum(mute[i] for i in closed)
        return 0

    def text(self, keep: np.ndarray) -> str:
        """Text of the kept elements: a line for each block, white space within it one space."""
        blocks, parts, breaks = [], [], False
        for element, text, new_block in self.pieces:
            breaks |= new_block
            if keep[element]:
                if breaks and parts:
                    blocks.append("".join(parts))
                    parts = []
                breaks = False
                parts.append(text)
        blocks.append("".join(parts))
        lines = (" ".join(html.unescape(b).split()) for b in blocks)
        return "\n".join(line for line in lines if line)


def node_features(page: Page) -> np.ndarray:
    parents, depths = np.array(page.parents), np.array(page.depths)
    sizes = np.array([len(t) - t.count(" ") for _, t, _ in page.pieces] + [0])
    owner = np.array([e for e, _, _ in page.pieces] + [0])
    linked = np.zeros(len(parents), bool)
    roles, above = np.array(page.roles), np.zeros(len(parents), np.int64)
    for i in range(1, len(parents)):
        linked[i] = linked[parents[i]] or page.tags[i] == "a"
        above[i] = above[parents[i]] | roles[parents[i]]
    total = np.concatenate([[0], np.cumsum(sizes)])
    links = np.concatenate([[0], np.cumsum(sizes * linked[owner])])
    starts, ends = np.array(page.starts), np.array(page.ends)
    text, link = total[ends] - total[starts], links[ends] - links[starts]
    inside, below = np.ones(len(parents), np.int64), np.zeros(len(parents), np.int64)
    for i in range(len(parents) - 1, 0, -1):
        inside[parents[i]] += inside[i]
        below[parents[i]] |= below[i] | roles[i]
    own = np.bincount(owner, sizes, len(parents))
    siblings = np.bincount(parents[1:], minlength=len(parents))
    parent = np.maximum(parents, 0)
    plain = [np.log1p(text), link / np.maximum(text, 1), np.log1p(text / inside), np.log1p(own), depths, siblings[parent], siblings, text / np.maximum(text[parent], 1), text / max(1, total[-1])]
    bits = [(x >> k) & 1 for x in (roles, above, below) for k in range(N_ROLES)]
    return np.stack([np.asarray(c, np.float32) for c in plain + bits], 1)


def decode(page: Page, odds: np.ndarray) -> np.ndarray:
    """The elements to keep: the best total of log odds in which none is kept without its parent.

    An element is expected to be what its parent is, so a quarter of the parent's odds is added to its own
    first. Root and body are no choice."""
    parents, own = page.parents, odds.tolist()
    for i, tag in enumerate(page.tags):
        own[i] = 0.0 if tag in ("html", "body") else own[i] + own[parents[i]] / 4
    best = own.copy()
    for i in range(len(parents) - 1, 0, -1):
        if best[i] > 0:
            best[parents[i]] += best[i]
    keep = [True] * len(parents)
    for i in range(1, len(parents)):
        keep[i] = keep[parents[i]] and (best[i] > 0 or page.tags[i] == "body")
    return np.array(keep)


def training_pages(count: int = 500, seed: int = 11) -> Iterator[tuple[str, set[str]]]:
    """Pages made up from common layouts, with the marks of the elements that aren't the article's.

    Every element has a `data-m` number, by which it is known. Text lengths vary freely, so that
    roles can't be told by length alone; marks of roles are sometimes left out."""
    draw = random.Random(seed)
    words = lambda a, b: " ".join("".join(draw.choices("aeionrstlmd", k=draw.randint(1, 9))) for _ in range(draw.randint(a, b)))
    number, outside = 0, set()

    def element(tag: str, inner: str, main: bool, names: str = "") -> str:
        nonlocal number
        number += 1
        if not main:
            outside.add(str(number))
        named = f' {draw.choice(["class", "id", "class"])}="{names}"' if names else ""
        return f'<{tag}{named} data-m="{number}">{inner}</{tag}>'

    def around(role: str) -> str:
        tag = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form"}.get(role, "section")
        token = draw.choice([t for t in ROLES[role].split() if t not in ("p", "form", "nav", "aside", "input", "fieldset")])
        tag, names = draw.choice([(tag, token), ("div", token), ("div", f"{token}-{draw.choice(['box', 'wrap', 'area', 'list'])}"), (tag if tag != "section" else "div", "" if tag != "section" else token)])
        if role == "menu" or role != "comments" and draw.random() < 0.3:
            inner = element("ul", "".join(element("li", element("a", words(1, 4), False), False) for _ in range(draw.randint(2, 9))), False)
        elif draw.random() < 0.5:
            inner = words(1, 40)
        else:
            inner = "".join(element(draw.choice(["p", "div", "p", "h3"]), words(1, 60), False) for _ in range(draw.randint(1, 5)))
        return element(tag, inner, False, names)

    for _ in range(count):
        number, outside = 0, set()
        body = [element(draw.choice(["h1", "h1", "h2"]), words(1, 14), True)] if draw.random() < 0.9 else []
        for _ in range(draw.choice([0, 1, 1, 2, 4, 8, 25])):
            kind, text = draw.random(), words(1, draw.choice([3, 30, 250]))
            if kind < 0.1:
                text = element("ul", "".join(element("li", words(1, 20), True) for _ in range(draw.randint(1, 6))), True)
            elif kind < 0.2:
                text = element(draw.choice(["h2", "h3", "blockquote"]), words(1, 12), True)
            else:
                text = element("p", element("b", text, True) if kind < 0.4 else text + (element("a", words(1, 4), True) if kind < 0.6 else ""), True)
            body.append(text)
        for role in ("advert", "sidebar", "form", "notice"):
            if draw.random() < 0.4:
                body.insert(draw.randint(0, len(body)), around(role))
        tag, names = draw.choice([("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "entry-content"), ("div", "article-body"), ("div", "post"), ("div", "")])
        parts = [element(tag, "".join(body), True, names)]
        # Names on what surrounds an article may be any role's: a section for legal news, a page that is one form.
        while draw.random() < 0.25:
            role = draw.choice([r for r in ROLES if r != "text"])
            token = draw.choice(ROLES[role].split())
            parts = [element(draw.choice(["div", "div", "section", "form"]), "".join(parts), True, draw.choice([token, f"{token}-page", f"content-area {token}", "layout", ""]))]
        before = [around(r) for r in ("notice", "header", "menu", "advert") if draw.random() < 0.6]
        after = [around(r) for r in ("comments", "sidebar", "advert", "form", "footer") if draw.random() < 0.55]
        inner = "".join(before + parts + after)
        yield (element("div", inner, True, draw.choice(["", "page", "wrapper", "container"])) if draw.random() < 0.4 else inner), outside


@lru_cache(maxsize=1)
def article_model() -> BoostedTrees:
    rows, labels = [], []
    for source, outside in training_pages():
        page = Page(f"<body>{source}</body>")
        marks = re.findall(r'data-m="(\d+)"', source)
        rows.append(node_features(page)[2:])
        labels.append([m not in outside for m in marks])
    return BoostedTrees.fit(np.concatenate(rows), np.concatenate(labels).astype(float), trees=50, depth=5, rate=0.4)


def main_texts(sources: list[str | None], model: BoostedTrees) -> list[str]:
    pages = [Page(s or "") for s in sources]
    rows = [node_features(p) for p in pages]
    odds = np.split(model.log_odds(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    return [p.text(decode(p, o)) for p, o in zip(pages, odds)]


def extract_main_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """`pages` without the html, with `text`, the article's text, and `n_chars`, its code points.

    A null or empty page, and one without an article, has an empty text. Other columns stay, but for
    ones named like the added."""
    others = [c for c in pages.columns if c not in (source, "text", "n_chars")]
    own = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in others)
    shared = pages.sparkSession.sparkContext.broadcast(article_model())  # 50 small trees

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "__html"):
                texts = main_texts(part.column(part.num_columns - 1).to_pylist(), shared.value)
                columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "text", "n_chars"])

    rows = pages.select(*[f"`{c}`" for c in others], pages[source].alias("__html"))
    return rows.mapInArrow(extract, own + "text string, n_chars bigint")
