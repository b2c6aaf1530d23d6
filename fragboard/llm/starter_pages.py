"""Synthetic labelled pages for training the extractor until a team has its own labelled data.

Pages consist of random words in common site layouts, with sections marked by semantic tags, by
class names, or not at all. Because the words are meaningless, the model learns from structure alone
and generalizes to any language.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fragboard.llm.html_features import SECTION_KEYWORDS
from fragboard.workspace import ship_package

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo an er in ol us".split()
_TAG_BY_SECTION = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_synthetic_pages(
    spark: SparkSession, nb_pages: int = 900, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with ``html`` and ground-truth ``main_text`` columns."""

    def generate_batches(batches):
        for batch in batches:
            sites = (
                _SyntheticSite(Random(f"{seed}/{page_id}"))
                for page_id in batch["id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist([site.page() for site in sites])

    ship_package(spark)
    return spark.range(nb_pages).mapInArrow(
        generate_batches, "html string, main_text string"
    )


class _SyntheticSite:
    """A random layout. Generate sections in page order, since `_main` records text in call order."""

    def __init__(self, rng: Random):
        self._random = rng
        self._marking = rng.choice(("tags", "tags", "names", "names", "none"))
        self._paragraph = rng.choice(("p", "p", "p", "p", "div"))
        self._main_blocks: list[str] = []

    def page(self) -> dict[str, str]:
        title = self._words(1, 11)
        top_sections = self._some(
            self._notice, self._header, self._menu, self._advert, self._form
        )
        main_column = self._story(title) + self._some(
            self._comments, self._teasers, self._advert
        )
        if self._marking == "tags" and self._chance(0.5):
            main_column = f"<main>{main_column}</main>"
        columns = [main_column, self._some(self._sidebar)]
        self._random.shuffle(columns)
        body = "".join(columns)
        if self._chance(0.1):
            body = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        if self._chance(0.4):
            wrapper_class = self._random.choice(
                ("row", "with-sidebar", "ad-layout", "content", "main")
            )
            body = f'<div class="{wrapper_class}">{body}</div>'
        body = top_sections + body + self._some(self._form, self._notice, chance=0.2)
        body += self._some(self._footer, chance=0.85)
        if self._chance(0.05):
            body = f"<form>{body}</form>"
        head = (
            f"<title>{title if self._chance(0.7) else ''} | {self._words(1, 2)}</title>"
        )
        body_classes = self._random.choice(
            ("", "", "", "nav-open has-header", "post comments-open")
        )
        html = f'<html><head>{head}</head><body class="{body_classes}">{body}</body></html>'
        return {"html": html, "main_text": "\n\n".join(self._main_blocks)}

    def _story(self, title: str) -> str:
        header = (
            self._main("h1" if self._chance(0.9) else "h2", title)
            if self._chance(0.9)
            else ""
        )
        header += self._some(self._byline, chance=0.3 * (self._marking != "none"))
        if self._chance(0.25):
            header = self._part("header", header)
        boilerplate_builders = (
            self._advert,
            self._teasers,
            self._form,
            self._notice,
            self._menu,
        )
        boilerplate_prob = self._random.choice((0, 0.02, 0.15)) * (
            self._marking != "none"
        )
        blocks = [
            self._passage() + self._some(*boilerplate_builders, chance=boilerplate_prob)
            for _ in range(
                self._random.choice((1, 2, 3, 5, 8, 12)) + 2 * (self._marking == "none")
            )
        ]
        if self._chance(0.15):
            tag = self._random.choice(("section", "div"))
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + 3])}</{tag}>"
                for i in range(0, len(blocks), 3)
            ]
        body = "".join(blocks)
        if self._chance(0.35):
            body = f'<div class="{self._name("content")}">{body}</div>'
        if self._marking != "none":
            body += self._some(self._byline, self._comments, self._footer, chance=0.15)
        if self._chance(0.1):
            return header + self._part("content", body)
        return (
            header + body
            if self._chance(0.05)
            else self._part("content", header + body)
        )

    def _passage(self) -> str:
        def build_items(tag: str, max_words: int) -> str:
            return self._repeat(
                2, 4, lambda: self._main(tag, self._prose(1, max_words))
            )

        match self._random.randrange(20):
            case 0 | 1:
                heading = self._main(
                    self._random.choice(("h2", "h3", "h4")), self._words(1, 7)
                )
                return heading + self._main(self._paragraph, self._prose(10, 80))
            case 2:
                return "<{0}>{1}</{0}>".format(
                    self._random.choice(("ul", "ol")), build_items("li", 14)
                )
            case 3:
                return f"<blockquote>{self._main('p', self._prose(3, 40))}</blockquote>"
            case 4:
                return f"<table><tr>{build_items('th', 2)}</tr><tr>{build_items('td', 4)}</tr></table>"
            case 5:
                tag = self._random.choice(("pre", "div", "blockquote"))
                return self._main(tag, self._prose(4, 60))
            case 6:
                return f"<figure><img src=x>{self._main('figcaption', self._prose(2, 12))}</figure>"
            case 7 | 8 | 9:
                boilerplate_phrase = "cookies " * self._chance(0.2)
                return self._main(
                    self._paragraph, boilerplate_phrase + self._prose(1, 6)
                )
            case 10 | 11:
                prefix = self._words(1, 20)
                link_text = self._words(1, 6)
                suffix = self._prose(1, 20)
                self._main_blocks.append(f"{prefix} {link_text} {suffix}")
                return f'<p>{prefix} <a href="/">{link_text}</a> {suffix}</p>'
        return self._main(self._paragraph, self._prose(8, 120))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        tag = self._random.choice(("div", "div", "p", "h1"))
        tagline = f"<p>{self._prose(3, 14)}</p>" * self._chance(0.4)
        site_name = f"<{tag}>{self._words(1, 3)}</{tag}>"
        return self._part("header", site_name + tagline + self._some(self._menu))

    def _notice(self) -> str:
        text = "cookies " * self._chance(0.5) + self._prose(6, 50)
        return self._part(
            "notice", f"{self._loose(text)}<button>{self._words(1, 2)}</button>"
        )

    def _advert(self) -> str:
        text = self._link(2, 12) if self._chance(0.3) else self._prose(1, 40)
        return self._part(
            "advert", self._loose("sponsored " * self._chance(0.2) + text)
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 3)}</label><input name=q>"
        return self._part(
            "form", f"<form>{self._loose(self._prose(2, 30))}{fields}</form>"
        )

    def _byline(self) -> str:
        attribution = f"{self._words(1, 4)} {self._link(1, 3)}"
        text = attribution if self._chance(0.6) else self._prose(2, 30)
        return self._part("byline", self._loose(text))

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return f"<div><h4>{self._link(3, 9)}</h4><p>{self._prose(6, 30)}</p></div>"

        entries = (
            self._links() if self._chance(0.6) else self._repeat(1, 3, build_teaser)
        )
        return self._part("sidebar", f"<h3>{self._words(1, 3)}</h3>{entries}")

    def _sidebar(self) -> str:
        paragraphs = self._repeat(1, 2, lambda: f"<p>{self._prose(8, 60)}</p>")
        heading = f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.6)
        return self._part(
            "sidebar", heading + paragraphs + self._some(self._links, self._advert)
        )

    def _comments(self) -> str:
        tag = self._random.choice(("div", "div", "li", "article", ""))
        has_author = self._marking == "none" or self._chance(0.7)

        def build_comment() -> str:
            text = (
                f"<div>{self._words(1, 4)}</div>" * has_author
                + f"<p>{self._prose(3, 80)}</p>"
            )
            return f"<{tag}>{text}</{tag}>" if tag else text

        heading = "<{0}>{1}</{0}>".format(
            self._random.choice(("h2", "h3")), self._words(1, 2)
        )
        return self._part(
            "comments", heading * self._chance(0.7) + self._repeat(1, 4, build_comment)
        )

    def _footer(self) -> str:
        line = self._loose("&copy; " * self._chance(0.6) + self._prose(2, 40))
        return self._part("footer", self._some(self._links) + line)

    def _part(self, section: str, inner_html: str) -> str:
        if self._marking == "tags" and (tag := _TAG_BY_SECTION.get(section)):
            return f"<{tag}>{inner_html}</{tag}>"
        tag = "div" if "<" in inner_html or self._chance(0.8) else "p"
        return f'<{tag} class="{self._name(section)}">{inner_html}</{tag}>'

    def _name(self, section: str) -> str:
        is_semantic = self._marking != "none" and self._chance(0.98)
        return (
            self._random.choice(SECTION_KEYWORDS[section].split())
            if is_semantic
            else "x"
        )

    def _main(self, tag: str, text: str) -> str:
        self._main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _links(self) -> str:
        if self._chance(0.3):
            return self._loose(self._repeat(2, 6, lambda: f"{self._link(1, 2)} | "))
        return f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._link(1, 6)}</li>')}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.75)

    def _words(self, min_words: int, max_words: int) -> str:
        nb_words = self._random.randint(min_words, max_words)
        prefixes, suffixes = (
            self._random.choices(_SYLLABLES, k=nb_words) for _ in range(2)
        )
        return " ".join(map(str.__add__, prefixes, suffixes))

    def _some(self, *builders, chance: float = 0.45) -> str:
        return "".join(builder() for builder in builders if self._chance(chance))

    def _repeat(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
