"""Generate training data for the block labeller without manual annotation.

Pages with an `article` element are weakly labelled from their markup. Most pages have none, so
text from sampled pages is also placed in synthetic layouts with known labels, which use semantic
tags, descriptive class names, or neither. Article and boilerplate text come from the same pool,
which forces the network to learn from structure and context.
"""

import html
import random
from collections.abc import Sequence

import numpy as np

from instep.llm.html_blocks import Page, read_page

# Tags and class tokens commonly used for each page region.
_REGIONS = {
    "article": (
        "article main section",
        "article body content entry main post prose story text",
    ),
    "frame": (
        "div main section",
        "col column container content grid inner layout main page row",
    ),
    "header": ("header", "banner brand head header logo masthead top topbar"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination",
    ),
    "notice": (
        "dialog div",
        "alert banner consent cookie cookies gdpr modal notice overlay popup",
    ),
    "advert": (
        "aside div",
        "ad ads advert advertisement adv promo promotion sponsor sponsored",
    ),
    "sidebar": (
        "aside",
        "aside complementary popular rail related secondary side sidebar widget",
    ),
    "tools": (
        "aside footer nav",
        "author byline meta share sharing social tags toolbar",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "section div",
        "comment comments discussion feedback replies reply responses",
    ),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
}
# Typical phrases for each kind of boilerplate.
_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "Accept",
        "Please enable JavaScript",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 50%"],
    "sidebar": ["Related articles", "Most read", "About us", "You may also like"],
    "tools": ["Share this:", "Posted on 3 May 2021 by", "Tags:"],
    "form": ["Subscribe to our newsletter", "Your email", "Search", "Sign in", "Send"],
    "comments": ["Comments", "3 replies", "Leave a reply"],
    "footer": [
        "© 2020 All rights reserved.",
        "Privacy policy | Terms of use",
        "Contact",
    ],
}
_BOILERPLATE_MARKERS = frozenset(
    "aside button dialog footer form label nav".split()
    + [f".{word}" for kind in list(_REGIONS)[3:] for word in _REGIONS[kind][1].split()]
)
# Private-use character that flags article blocks; it is stripped after parsing.
_SENTINEL_CHAR = "\ue000"

Example = tuple[Page, np.ndarray]


def self_labelled(page: Page) -> Example | None:
    """Derive block labels from markup, if the page has exactly one `article` outside boilerplate.

    Within the article, link-only `div` blocks and header content other than the headline are
    labelled as boilerplate.
    """
    paths, n_articles = [frozenset()], 0
    relevant_markers = _BOILERPLATE_MARKERS | {"article", "header", "h1"}
    for parent, markers in zip(page.parents[1:], page.marks[1:], strict=True):
        paths.append(paths[parent] | relevant_markers.intersection(markers))
        n_articles += markers[0] == "article" and paths[-1].isdisjoint(
            _BOILERPLATE_MARKERS
        )
    article_paths = {"article"}, {"article", "h1"}, {"article", "header", "h1"}
    labels = np.array(
        [paths[enclosing] in article_paths for enclosing in page.holders], np.float32
    )
    in_div = np.array(
        [page.marks[container][0] == "div" for container in page.boxes], bool
    )
    labels[in_div & (np.array(page.link_shares) == 1)] = 0
    return (page, labels) if n_articles == 1 and labels.any() else None


def generate_synthetic_page(prose: Sequence[str], seed: int) -> Example:
    """Generate a labelled page by filling a random layout with passages from `prose`."""
    page = read_page(_LayoutGenerator(prose, seed).page())
    labels = np.array([_SENTINEL_CHAR in text for text in page.texts], np.float32)
    page.texts = [text.replace(_SENTINEL_CHAR, "") for text in page.texts]
    return page, labels


class _LayoutGenerator(random.Random):
    def __init__(self, prose: Sequence[str], seed: int) -> None:
        super().__init__(seed)
        self._prose = prose
        self._tagged = self.choice([0, 0, 0.5, 1])
        self._named = self.choice([0, 0.6, 1, 1])

    def page(self) -> str:
        headline = self._words(2, 12)
        title = self.choice(
            [headline, f"{headline} | {self._words(1, 2)}", self._words(1, 4), ""]
        )
        article = self._maybe(0.96, self._article(headline))
        if self.random() < 0.06:
            return article
        after_article = self._some(
            0.35, "tools", "advert", "sidebar", "form"
        ) + self._some(0.5, "comments")
        columns = [
            self._frame(self._some(0.15, "menu", "advert") + article + after_article)
        ]
        columns.insert(
            self.randrange(2), self._frame(self._some(0.4, "sidebar", "advert", "menu"))
        )
        middle = "".join(columns)
        if self.random() < 0.1:
            middle = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        top = self._some(0.7, "header", "menu") + self._some(
            0.3, "notice", "advert", "form"
        )
        bottom = self._some(0.15, "comments", "menu") + self._some(0.85, "footer")
        notices = self._some(0.15, "notice"), self._some(0.15, "notice")
        body = self._frame(top + self._frame(middle) + bottom).join(notices)
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self, headline: str) -> str:
        heading_tag = self.choice(["h1", "h1", "h1", "h2"])
        class_attr = self._maybe(
            0.3, f' class="{self.choice(["title", "headline", "entry-title"])}"'
        )
        heading = self._maybe(
            0.85,
            f"<{heading_tag}{class_attr}>{_SENTINEL_CHAR}{headline}</{heading_tag}>",
        )
        template = self.choice(
            ["<p>{}</p>"] * 6 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        parts = []
        for _ in range(self.choice([1, 1, 2, 3, 4, 6, 9, 14, 30])):
            parts.append(self._passage(template))
            if self.random() < 0.12:
                kind = self.choice(
                    ["advert", "advert", "sidebar", "tools", "form", "notice"]
                )
                parts.append(self._clutter(kind, recognisable=True))
            parts.append(
                self._maybe(0.02, f"<div>{self._link(2)} {self._link(2)}</div>")
            )
        if self.random() < 0.25:
            group_size = self.choice([1, 1, 6, 99])
            tag = self.choice("div div section font span".split())
            groups = [
                "".join(parts[start : start + group_size])
                for start in range(0, len(parts), group_size)
            ]
            parts = [f"<{tag}>{group}</{tag}>" for group in groups]
        body = "".join(parts)
        body = self._region("article", body, "div") if self.random() < 0.3 else body
        byline = self._maybe(0.25, self._clutter("tools", recognisable=True))
        footer = self._maybe(
            0.25, self._clutter(self.choice(["tools", "comments", "footer"]), True)
        )
        return self.choice(
            [self._region("article", heading + byline + body + footer)] * 7
            + [heading + byline + self._region("article", body), heading + body]
            + [
                self._region(
                    "article",
                    f"<header>{heading}{byline}</header>{body}{footer}",
                    "article",
                )
            ]
        )

    def _passage(self, template: str) -> str:
        if self.random() < 0.78:
            return template.format(self._sentences())
        items = [_SENTINEL_CHAR + self._words(1, 14) for _ in range(self.randint(2, 4))]
        return self.choice(
            [
                f"<h2>{items[0]}</h2>",
                f"<h3>{items[0]}</h3>",
                f"<ul><li>{'<li>'.join(items)}</ul>",
                f"<ol><li>{'<li>'.join(items)}</ol>",
                f"<table><tr><th>{'<th>'.join(items)}<tr><td>{'<td>'.join(items)}</table>",
                f"<blockquote>{self.choice(['', '<p>'])}{self._sentences()}</blockquote>",
                f"<pre>{self.choice(['', '<code>'])}{items[0]}</pre>",
                f"<figure><img><figcaption>{items[0]}</figcaption></figure>",
            ]
        )

    def _sentences(self) -> str:
        text = _SENTINEL_CHAR + self._words(1, self.choice([3, 20, 60, 200]))
        tag = self.choice(["b", "em", "i", "span", "strong"])
        text_with_link = f"{text} {self._link(4)} {self._words(3, 30)}"
        return self.choice([text, text, text, text_with_link, f"<{tag}>{text}</{tag}>"])

    def _clutter(self, kind: str, recognisable: bool = False) -> str:
        phrase = self.choice(
            [self.choice(_PHRASES.get(kind, ["Home"])), self._words(1, 5)]
        )
        blurb = self.choice(["{}", "<p>{}</p>"]).format(
            self._words(3, self.choice([15, 60]))
        )
        heading = self._maybe(
            0.6, "<h{0}>{1}</h{0}>".format(self.randint(2, 4), phrase)
        )
        if kind == "menu":
            inner_html = self._links(2)
        elif kind == "header":
            inner_html = self.choice(
                [f"<h1>{phrase}</h1>", self._link(3), phrase, heading + blurb]
            )
            inner_html += self._some(0.4, "menu")
        elif kind == "sidebar":
            inner_html = heading + self.choice(
                [self._links(9), blurb, blurb * 2 + self._links(9)]
            )
        elif kind == "form":
            inner_html = f"{self._maybe(0.5, blurb)}<label>{phrase}</label><button>{phrase}</button>"
        elif kind == "comments":
            inner_html = heading + self._comments()
        else:
            inner_html = self.choice(
                [blurb, f"{phrase} {blurb}", phrase, self._link(12)]
            )
            inner_html += self.choice(
                ["", "", self._links(2), f"<button>{phrase}</button>"]
            )
        return self._region(kind, inner_html, recognisable=recognisable)

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article", "blockquote", "p"])
        class_name = "comment" if self.random() < 0.7 * self._named else self._opaque()
        author = self.choice(
            ["<b>{}</b> ", "<span>{}</span> ", "<a>{}</a> ", "<div>{}</div>", ""]
        )
        text = "{}" if tag == "p" else self.choice(["{}", "<p>{}</p>", "<p>{}</p>"])
        template = f'<{tag} class="{class_name}">{author}{text}</{tag}>'
        max_lengths = (self.choice([10, 40, 150]) for _ in range(self.randint(1, 6)))
        return "".join(
            template.format(self._words(1, 2), self._words(2, n)) for n in max_lengths
        )

    def _region(
        self, kind: str, inner_html: str, tag: str = "", recognisable: bool = False
    ) -> str:
        tags, class_tokens = (names.split() for names in _REGIONS[kind])
        tag = tag or (self.choice(tags) if self.random() < self._tagged else "div")
        class_name = self._maybe(0.7, self._opaque())
        if self.random() < self._named or recognisable and tag in ("div", "section"):
            suffix = self.choice(
                "area block body box container content item post site text".split()
            )
            class_name = self.choice(class_tokens) + self._maybe(0.35, f"-{suffix}")
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _frame(self, inner_html: str) -> str:
        return self._region("frame", inner_html) if self.random() < 0.4 else inner_html

    def _some(self, probability: float, *kinds: str) -> str:
        selected = [
            kind
            for kind in self.sample(kinds, len(kinds))
            if self.random() < probability
        ]
        return "".join(map(self._clutter, selected))

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self.random() < probability else ""

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self.randint(2, 6))]
        link_list = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.choice(
            [link_list, link_list, " | ".join(links), f"<p>{'<p>'.join(links)}</p>"]
        )

    def _link(self, max_words: int) -> str:
        return f"<a>{self._words(1, max_words)}</a>"

    def _opaque(self) -> str:
        return "".join(self.choices("bcdfghjklmnpqrstvwxz", k=6))

    def _words(self, min_words: int, max_words: int) -> str:
        count = self.randint(min_words, max_words)
        words = (
            self.choice(self._prose)
            .replace(_SENTINEL_CHAR, "?")
            .split(maxsplit=count)[:count]
        )
        return html.escape(" ".join(words))
