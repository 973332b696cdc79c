"""Generate synthetic training pages with labelled main text from the words of a real page.

Semantic markup only provides labels for the pages that are easiest to extract. Synthetic layouts cover
the harder cases: sections with descriptive, uninformative or missing class names, nesting in divs or
table cells, ads inside the article, and comment threads longer than the article itself.
"""

import string
from collections.abc import Callable, Sequence
from html import escape
from random import Random

from tallyhouse.llm.pages.features import ATTRIBUTE_WORDS

# Attribute that labels an element's direct text as main text. No feature reads it, so the label does not leak.
MAIN_MARK = "data-main"
_GENERIC_CLASS_NAMES = (
    "block box col container grid inner item row section wrap wrapper".split()
)


class SyntheticLayout:
    """A randomly generated HTML page, deterministic for the given words and seed."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words, self._random = words, Random(seed)
        self._semantic_chance = self._random.choice([0, 0, 0.6, 1])
        self._naming_chance = self._random.choice([0, 0.6, 1])
        self._paragraph_style = self._random.choice(["p"] * 6 + ["div", "br"])
        self._paragraph_name = self._meaningless() if self._chance(0.3) else ""
        self._paragraph_words = self._random.choice([12, 30, 60, 120])

    def html(self) -> str:
        after_article = self._some(0.2, self._links, self._advert) + self._some(
            0.45, self._comments
        )
        in_column, below_columns = (
            (after_article, "") if self._chance(0.7) else ("", after_article)
        )
        columns = [self._article() + in_column]
        for _ in range(self._random.choice([0, 1, 1, 2])):
            columns.insert(
                self._random.choice([0, len(columns), len(columns)]), self._sidebar()
            )
        top = self._some(0.7, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        bottom = self._some(0.2, self._advert, self._form) + self._some(
            0.85, self._footer
        )
        if self._chance(0.15):
            rows = (
                "".join(f"<td>{cell}</td>" for cell in cells)
                for cells in ([top], columns, [below_columns], [bottom])
            )
            body = f"<table>{''.join(f'<tr>{row}</tr>' for row in rows)}</table>"
        else:
            columns_html = (
                self._part("main", "content", "".join(columns))
                if self._chance(0.5)
                else "".join(columns)
            )
            body = top + columns_html + below_columns + bottom
        page = self._wrapped(body + self._some(0.15, self._notice))
        if self._chance(0.06):
            page = self._random.choice(
                ["<form>{}</form>", '<div class="with-sidebar">{}</div>']
            ).format(page)
        return page

    def _article(self) -> str:
        num_paragraphs = self._random.choice([1, 1, 2, 2, 3, 5, 8, 14, 25, 80])
        has_boilerplate = self._chance(0.5)
        blocks, rare_builders = [self._paragraph()], (self._form, self._hidden)
        for _ in range(num_paragraphs - 1):
            if has_boilerplate:
                blocks.append(
                    self._some(0.2, self._advert)
                    + self._some(0.06, self._links, self._notice, *rare_builders)
                )
            blocks.append(self._some(0.3, self._other_block) + self._paragraph())
        if self._chance(0.15):
            class_attr = self._meaningless()
            tag = self._random.choice(["section", "div"])
            section_size = self._random.randint(1, 5)
            sections = (
                "".join(blocks[start : start + section_size])
                for start in range(0, len(blocks), section_size)
            )
            blocks = [
                f"<{tag}{class_attr} {MAIN_MARK}>{section}</{tag}>"
                for section in sections
            ]
        body = "".join(blocks)
        if self._chance(0.35):
            body = self._part("div", "content", body, MAIN_MARK)
        title = (
            self._main(self._random.choice(["h1"] * 7 + ["h2"]), self._text(1, 14))
            if self._chance(0.93)
            else ""
        )
        if self._chance(0.2):
            title = self._random.choice(
                ["<header>{}</header>", '<div class="post-header">{}</div>']
            ).format(title)
        after_body = self._some(0.12, self._links, self._tags, self._comments)
        return self._wrapped(
            self._part("article", "content", title + body + after_body, MAIN_MARK)
        )

    def _paragraph(self) -> str:
        text = (
            self._text(1, 6)
            if self._chance(0.15)
            else self._text(4, 2 * self._paragraph_words)
        )
        if self._chance(0.2):
            text = f"{text} {self._link(1, 5)} {self._text(1, 25)}"
        if self._chance(0.2):
            text = f"<b>{self._text(1, 4)}</b> {text}"
        if self._paragraph_style == "br":
            return f"{text}<br><br>"
        return self._main(self._paragraph_style, text, self._paragraph_name)

    def _other_block(self) -> str:
        match self._random.choice(
            ["heading"] * 3 + ["list", "list", "quote", "code", "table", "figure"]
        ):
            case "heading":
                return self._main(self._random.choice(["h2", "h3"]), self._text(1, 9))
            case "list":
                return f"<ul>{self._several(2, 5, lambda: self._main('li', self._text(1, 25)))}</ul>"
            case "quote":
                text = self._text(4, 60)
                return self._main(
                    "blockquote", self._main("p", text) if self._chance(0.5) else text
                )
            case "code":
                return self._main("pre", self._text(3, 40))
            case "table":
                rows = self._several(
                    1, 3, lambda: f"<tr>{self._main('td', self._text(1, 6)) * 2}</tr>"
                )
                return f"<table>{rows}</table>"
        return f"<figure><img>{self._main('figcaption', self._text(3, 15))}</figure>"

    def _header(self) -> str:
        site_name = self._random.choice([self._link, self._text])(1, 3)
        site_title = self._element(self._random.choice(["div", "div", "h1"]), site_name)
        tagline = self._some(0.5, lambda: self._prose(3, 14))
        return self._part(
            "header",
            "frame",
            site_title + tagline + self._some(0.4, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("nav", "menu", self._link_list(1, 2))

    def _links(self) -> str:
        return self._part(
            "aside", "side", self._some(0.6, self._heading) + self._link_list(1, 9)
        )

    def _tags(self) -> str:
        return self._part("footer", "frame", self._link_list(1, 2))

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return self._element(
                teaser_tag, f"<h4>{self._link(2, 8)}</h4>{self._prose(6, 30)}"
            )

        teaser_tag = "article" if self._chance(self._semantic_chance / 2) else "div"
        widget_builders = [
            self._links,
            self._advert,
            self._form,
            lambda: self._several(2, 4, build_teaser),
        ]
        widget_builders += [
            lambda: self._some(0.7, self._heading) + self._prose(8, 70)
        ] * 2
        return self._part(
            "aside",
            "side",
            self._several(1, 3, lambda: self._random.choice(widget_builders)()),
        )

    def _advert(self) -> str:
        variants = [
            self._text(3, 30),
            self._link(3, 16),
            self._prose(5, 30) + self._some(0.6, lambda: self._link(1, 3)),
        ]
        return self._part(
            self._random.choice(["div", "div", "aside"]),
            "advert",
            self._random.choice(variants),
        )

    def _notice(self) -> str:
        call_to_action = self._random.choice(
            ["", self._link(1, 3), f"<button>{self._text(1, 2)}</button>"]
        )
        return self._part(
            "div",
            "notice",
            self._random.choice([self._prose, self._text])(8, 50)
            + f" {call_to_action}",
        )

    def _hidden(self) -> str:
        return f"<{(tag := self._random.choice(['div', 'p']))} hidden>{self._text(3, 40)}</{tag}>"

    def _form(self) -> str:
        controls = f"<label>{self._text(1, 4)}</label><input><button>{self._text(1, 2)}</button>"
        form = f"<form>{self._some(0.4, self._heading, lambda: self._prose(5, 30))}{controls}</form>"
        return (
            self._part("div", "notice", self._prose(4, 20) + form)
            if self._chance(0.3)
            else form
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        class_attr = self._name("comment")
        has_author = self._chance(0.8)
        has_reply = self._chance(0.5)
        build_author = self._random.choice([self._link, self._text])

        def build_comment() -> str:
            byline = (
                f"<div>{build_author(1, 2)} {self._random.randint(1, 2030)}</div>"
                * has_author
            )
            text = self._several(1, 2, lambda: f"<p>{self._text(3, 80)}</p>")
            return f"<{tag}{class_attr}>{byline}{text}{self._link(1, 1) * has_reply}</{tag}>"

        thread = self._several(1, 6, build_comment)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._part(
            "section",
            "comment",
            self._some(0.7, self._heading) + thread + self._some(0.3, self._form),
        )

    def _footer(self) -> str:
        line = f"{'&copy; ' * self._chance(0.7)}{self._text(3, 40)}"
        line = self._element("p", line) if self._chance(0.5) else line
        return self._part(
            "footer", "frame", self._some(0.5, lambda: self._link_list(1, 3)) + line
        )

    def _link_list(self, min_words: int, max_words: int) -> str:
        if self._chance(0.35):
            return self._several(2, 7, lambda: f"{self._link(min_words, max_words)} | ")
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(min_words, max_words)}</li>')}</ul>"

    def _heading(self) -> str:
        return self._element(self._random.choice(["h2", "h3", "div"]), self._text(1, 4))

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._element(
            self._random.choice(["p", "p", "div"]), self._text(min_words, max_words)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._text(min_words, max_words)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self._random.choices(
                    self._words, k=self._random.randint(min_words, max_words)
                )
            )
        )

    def _main(self, tag: str, content: str, class_attr: str = "") -> str:
        return f"<{tag}{class_attr} {MAIN_MARK}>{content}</{tag}>"

    def _part(
        self, semantic_tag: str, role: str, content: str, label_attr: str = ""
    ) -> str:
        tag = semantic_tag if self._chance(self._semantic_chance) else "div"
        return f"<{tag}{self._name(role)} {label_attr}>{content}</{tag}>"

    def _element(self, tag: str, content: str) -> str:
        return f"<{tag}{self._meaningless() * self._chance(0.4)}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        for _ in range(self._random.choice([0, 0, 0, 1, 2])):
            content = self._element("div", content)
        return content

    def _name(self, role: str) -> str:
        if self._chance(self._naming_chance):
            prefix = self._random.choice(
                ["post-", "article-", "main-", "site-"]
            ) * self._chance(0.2)
            return (
                f' class="{prefix}{self._random.choice(ATTRIBUTE_WORDS[role].split())}"'
            )
        return self._meaningless() * self._chance(0.6)

    def _meaningless(self) -> str:
        letters = "".join(self._random.choices(string.ascii_lowercase, k=5))
        return f' class="{self._random.choice([letters, self._random.choice(_GENERIC_CLASS_NAMES)])}"'

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
