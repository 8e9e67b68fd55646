"""Generate a small synthetic dataset for training an extractor when no labelled crawl is available.

Each page is an article surrounded by common site boilerplate. The text is placeholder words, since
the features only count words. Pages use one of four markup styles, so the decision tree learns to
use semantic markup where present and to work without it.
"""

import itertools
import random

from pyspark.sql import DataFrame, SparkSession

from stintworks.llm.main_text import BLOCK_SEPARATOR
from stintworks.operators.frames import literal_frame

# The opening tag of each page section, per style. Unlisted sections default to a plain div.
_STYLES = (
    {
        "masthead": "header",
        "menu": "nav",
        "notice": 'div class="cookie-notice"',
        "advert": 'div class="advert"',
        "article": "article",
        "teasers": "aside",
        "comments": 'section id="comments"',
        "signup": "form",
        "footer": "footer",
    },
    {
        "masthead": 'div id="header"',
        "menu": 'div class="main-menu"',
        "notice": 'div class="consent"',
        "article": 'div class="post-content"',
        "teasers": 'div id="sidebar"',
        "comments": 'div class="comment-list"',
        "footer": 'div id="footer"',
    },
    {"article": "main"},
    {"comments": 'div id="comments"'},
)
_PASSAGE_WEIGHTS = {
    "paragraph": 10,
    "remark": 5,
    "linking": 3,
    "section": 2,
    "pointer": 1,
    "list": 1,
    "citation": 1,
    "related": 1,
}


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate `num_pages` rows of `html` and `main_text`, deterministically for a given seed."""
    rng = random.Random(seed)
    styles = itertools.islice(itertools.cycle(_STYLES), num_pages)
    rows = (_PageGenerator(rng, style).page() for style in styles)
    return literal_frame(spark, rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: random.Random, style: dict[str, str]):
        self._chance, self._style = rng, style
        self._is_bare = self._happens(0.2)
        self._serial = itertools.count()
        self._main_blocks: list[str] = []

    def page(self) -> dict[str, str]:
        sections = [
            self._part("masthead", 0.6, self._words(1, 6)),
            self._part("notice", 0.3, f"{self._words(6, 18)} {self._link(1, 3)}"),
            self._part("menu", 0.9, self._menu()),
            self._part("advert", 0.4, self._advert()),
            self._part("article", 1, self._article()),
            self._part("comments", 0.4, self._some(1, 4, self._comment)),
            self._part(
                "teasers", 0.5, self._words(1, 3) + self._some(2, 5, self._teaser)
            ),
            self._part("advert", 0.2, self._advert()),
            self._part("signup", 0.2, f"<label>{self._words(2, 8)}</label><input>"),
            self._part("footer", 0.9, self._footer()),
        ]
        return {
            "html": f"<html><body>{''.join(sections)}</body></html>",
            "main_text": BLOCK_SEPARATOR.join(self._main_blocks),
        }

    def _part(self, name: str, probability: float, inner_html: str) -> str:
        opening_tag = self._style.get(name, "div")
        is_included = name == "article" or (
            not self._is_bare and self._happens(probability)
        )
        return (
            f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
            if is_included
            else ""
        )

    def _article(self) -> str:
        if self._is_bare and self._happens(0.4):
            return self._passage()
        title = (
            ("", self._words(1, 14)) if self._happens(0.15) else (self._words(1, 14),)
        )
        headline = self._main("h1", *title) if self._happens(0.8) else ""
        share_links = self._menu() if self._happens(0.25) else ""
        return headline + self._some(1, 9, self._passage) + share_links

    def _passage(self) -> str:
        kind = self._chance.choices(*zip(*_PASSAGE_WEIGHTS.items()))[0]
        if kind == "remark":
            return self._main("p", self._words(1, 14))
        if kind == "linking":
            return self._main(
                "p", self._words(1, 20), self._words(1, 6), self._words(1, 20)
            )
        if kind == "pointer":
            return self._main("p", self._words(1, 2), self._words(1, 12))
        if kind == "list":
            return f"<ul>{self._some(2, 4, lambda: self._main('li', self._words(2, 20)))}</ul>"
        prefix = ""
        if kind == "section":
            prefix = self._main("h2", self._words(1, 8))
        elif kind == "related":
            prefix = self._menu()
        elif kind == "citation":
            prefix = self._main("p", self._words(1, 40)) + self._main(
                "p", "", self._words(1, 12)
            )
        return prefix + self._main("p", self._words(3, 90))

    def _main(
        self, tag: str, text: str, link_text: str = "", tail_text: str = ""
    ) -> str:
        self._main_blocks.append(f"{text} {link_text} {tail_text}".strip())
        link = f' <a href="/">{link_text}</a> {tail_text}' if link_text else ""
        return f"<{tag}>{text}{link}</{tag}>"

    def _menu(self) -> str:
        if self._happens(0.4):
            return f"<div>{self._some(3, 7, lambda: self._link(1, 2) + ' | ')}</div>"
        return f"<ul>{self._some(3, 7, lambda: f'<li>{self._link(1, 3)}</li>')}</ul>"

    def _advert(self) -> str:
        return self._link(3, 12) if self._happens(0.5) else self._words(1, 12)

    def _teaser(self) -> str:
        summary = f" {self._words(1, 6)}" if self._happens(0.4) else ""
        return f"<p>{self._link(3, 12)}{summary}</p>"

    def _comment(self) -> str:
        return f"<div>{self._link(1, 2)} {self._words(2, 4)}</div><p>{self._words(2, 60)}</p>"

    def _footer(self) -> str:
        return (
            self._menu() if self._happens(0.5) else ""
        ) + f"<p>{self._words(3, 16)}</p>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text whose first word makes it unique within the page."""
        return f"w{next(self._serial):03}" + " word" * (
            self._chance.randint(min_words, max_words) - 1
        )

    def _some(self, min_count: int, max_count: int, make_fragment) -> str:
        return "".join(
            make_fragment() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
