"""Generate training examples for the block labeller from unlabelled pages.

Pages whose markup identifies the article are weakly labelled from that markup. Their text also fills synthetic
layouts, whose labels are known by construction. Many of these layouts have no semantic tags or class names, which
forces the model to also learn from links, text length, words and block order.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Callable, Sequence

from tidegauge.llm.html_blocks import Block, Element, extract_text_blocks

Example = tuple[list[Block], list[bool]]

# Common (tags, class or id values) for each page section.
_MARKUP = {
    "article": (
        "article main",
        "article content main post entry story post-content article-body entry-content",
    ),
    "header": ("header", "header masthead topbar site-header banner"),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs pagination main-menu",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related popular related-posts complementary",
    ),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo ad-slot"),
    "notice": (
        "dialog",
        "cookie cookies consent notice alert popup modal disclaimer cookie-banner",
    ),
    "share": ("nav", "share social tags share-buttons"),
    "form": ("form", "newsletter subscribe signup search login"),
    "comments": (
        "",
        "comments comment replies reply responses discussion comment-list",
    ),
    "footer": ("footer", "footer foot bottom copyright legal site-footer contentinfo"),
}
_LAYOUT_NAMES = (
    "wrapper container page row col inner box grid layout text body section".split()
)
# Typical boilerplate text, by page section.
_BOILERPLATE_PHRASES = {
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save"),
    "form": ("Subscribe to our newsletter", "Sign in", "Your email address"),
    "comments": ("Comments", "Leave a reply", "Reader comments"),
    "footer": (
        "© All rights reserved.",
        "Privacy policy · Terms of use",
        "Copyright ©",
    ),
}

_BOILERPLATE_MARKUP = [
    markup for section, markup in _MARKUP.items() if section != "article"
]
_BOILERPLATE_TAGS = frozenset(
    tag for tags, _ in _BOILERPLATE_MARKUP for tag in tags.split()
)
_BOILERPLATE_NAMES = frozenset(
    name for _, names in _BOILERPLATE_MARKUP for name in names.split()
)
_LIST_TAG_PAIRS = [
    ("ul", "li"),
    ("ol", "li"),
    ("table", "td"),
    ("blockquote", "p"),
    ("dl", "dd"),
]


def label_by_markup(blocks: list[Block]) -> list[bool]:
    """Label blocks as content if they are inside `article` (falling back to `main`) and outside any boilerplate."""
    paths = [list(block.element.path()) for block in blocks]
    container = (
        "article"
        if any(element.tag == "article" for path in paths for element in path)
        else "main"
    )
    return [
        any(element.tag == container for element in path)
        and not any(map(is_furniture, path))
        for path in paths
    ]


def is_furniture(element: Element) -> bool:
    """Return whether the element's tag or name tokens indicate boilerplate."""
    return element.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(
        element.names
    )


class LayoutSampler:
    """Generates synthetic pages with random layouts and text sampled from `words`."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._rng = random.Random(seed)
        self._words = [*words, *(self._nonsense() for _ in range(500))]
        self._explicit = 1.0

    def example(self) -> Example:
        """Generate a page and return its blocks and labels, which are True for article content."""
        # Prefix article blocks with a private-use character so their labels can be recovered after parsing.
        marker = "\ue000"
        blocks = extract_text_blocks(self.page(lambda text: marker + text))
        labels = [block.text.startswith(marker) for block in blocks]
        return [
            Block(block.text.removeprefix(marker), block.element, block.link_share)
            for block in blocks
        ], labels

    def page(self, transform: Callable[[str], str]) -> str:
        """Generate the HTML for a page, applying `transform` to the text of each article block."""
        rng = self._rng
        self._explicit = rng.choice([0.0, 0.7, 1.0, 1.0, 1.0])
        content = self._some("sidebar", "menu", "advert", chance=0.2) + self._article(
            transform
        )
        content += self._some(
            "share", "advert", "comments", "form", "sidebar", chance=0.4
        )
        if rng.random() < 0.3:
            content = (
                self._part("article", content)
                if self._explicit == 1
                else self._plain(content)
            )
        body = (
            self._some("notice", "header", "menu", "form", "advert", chance=0.5)
            + content
        )
        body += self._some("advert", "menu", "footer", "notice", chance=0.5)
        body = self._plain(body) if rng.random() < 0.4 else body
        return f"<html><body>{body}</body></html>" if rng.random() < 0.9 else body

    def _article(self, transform: Callable[[str], str]) -> str:
        rng = self._rng
        parts = (
            [f"<h1>{transform(self._text(1, 12))}</h1>"] if rng.random() < 0.85 else []
        )
        paragraph_tag = rng.choice(["p", "p", "p", "div"])
        for _ in range(int(2 ** rng.uniform(0, 4.5))):
            link = self._link() if rng.random() < 0.2 else ""
            parts.append(
                f"<{paragraph_tag}>{transform(self._text(1, 160))} {link}</{paragraph_tag}>"
            )
            if rng.random() < 0.25:
                outer, inner = rng.choice(_LIST_TAG_PAIRS)
                items = "".join(
                    f"<{inner}>{transform(self._text(1, 25))}</{inner}>"
                    for _ in range(rng.randint(1, 4))
                )
                parts.append(f"<{outer}>{'<tr>' * (outer == 'table')}{items}</{outer}>")
            if rng.random() < 0.25:
                tag = rng.choice(
                    ["h2", "h3", "h4", "pre", "blockquote", "figcaption", "section"]
                )
                parts.append(f"<{tag}>{transform(self._text(1, 20))}</{tag}>")
            if rng.random() < 0.05:
                parts.append(transform(self._text(1, 160)))
            if self._explicit == 1:
                parts.append(
                    self._some(
                        "advert", "share", "sidebar", "form", "notice", chance=0.04
                    )
                )
        content = self._plain("".join(parts)) if rng.random() < 0.3 else "".join(parts)
        return self._part(
            "article",
            content
            + self._some("footer", "comments", chance=0.25 * (self._explicit == 1)),
        )

    def _some(self, *sections: str, chance: float) -> str:
        return "".join(
            self._part(name, self._furniture(name))
            for name in sections
            if self._rng.random() < chance
        )

    def _furniture(self, section: str) -> str:
        rng = self._rng
        use_phrase = (
            section in _BOILERPLATE_PHRASES and rng.random() > 0.7 * self._explicit
        )
        phrase = rng.choice(_BOILERPLATE_PHRASES[section]) if use_phrase else ""
        links = [self._link() for _ in range(rng.randint(1, 8))]
        links_html = rng.choice(
            [" | ".join(links), "<ul><li>" + "<li>".join(links) + "</ul>"]
        )
        text = f"{phrase} {self._text(1, 80 if self._explicit == 1 else 10)}"
        text = rng.choice([text, f"<p>{text}</p>", self._plain(text)])
        if section in ("menu", "share"):
            return links_html
        if section == "header":
            return (
                rng.choice(
                    [text, f"<h1>{self._text(1, 4)}</h1>", f"<h1>{self._link()}</h1>"]
                )
                + links_html
            )
        heading_tag = rng.choice(["h2", "h3", "h4"])
        heading = f"<{heading_tag}>{phrase or self._text(1, 4)}</{heading_tag}>" * (
            rng.random() < 0.6
        )
        if section == "comments":
            return heading + "".join(self._comment() for _ in range(rng.randint(1, 5)))
        if section in ("sidebar", "footer"):
            return (
                heading * (section == "sidebar") + text + rng.choice(["", links_html])
            )
        return text + rng.choice(["", self._link()])

    def _comment(self) -> str:
        tag = self._rng.choice(
            ["div", "div", "li", "article"] if self._explicit == 1 else ["div", "li"]
        )
        author = f"<div>{self._link()}</div>" * (
            self._explicit < 1 or self._rng.random() < 0.5
        )
        comment = f"{author}<p>{self._text(2, 90)}</p>"
        return (
            f"<{tag}>{comment}</{tag}>"
            if author or self._rng.random() < 0.5
            else comment
        )

    def _part(self, section: str, content: str) -> str:
        rng, (tags, names) = self._rng, _MARKUP[section]
        if rng.random() >= self._explicit:
            return self._plain(content)
        if tags and rng.random() < 0.5:
            tag = rng.choice(tags.split())
            css_class = rng.choice(
                ["", "", self._nonsense(), rng.choice(names.split())]
            )
        else:
            tag = rng.choice(["div", "div", "div", "section", "td"])
            css_class = rng.choice(names.split())
            css_class += rng.choice(
                ["", "", f" {self._nonsense()}", f"-{rng.choice(_LAYOUT_NAMES)}"]
            )
        element = f'<{tag} class="{css_class}">{content}</{tag}>'
        return f"<table><tr>{element}</table>" if tag == "td" else element

    def _plain(self, content: str) -> str:
        css_class = self._rng.choice(
            ["", self._nonsense(), self._rng.choice(_LAYOUT_NAMES)]
        )
        return f'<div class="{css_class}">{content}</div>'

    def _link(self) -> str:
        return f'<a href="/">{self._text(1, 5)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        count = round(min_words + (max_words - min_words) * self._rng.random() ** 2)
        start = self._rng.randrange(len(self._words) - count)
        return html.escape(" ".join(self._words[start : start + count]))

    def _nonsense(self) -> str:
        return "".join(
            self._rng.choices(string.ascii_lowercase, k=self._rng.randint(2, 8))
        )
