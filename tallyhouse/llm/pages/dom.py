"""Parse the block structure of HTML pages into flat arrays. Like a browser, the parser tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import cached_property
from html import unescape

import numpy as np

ROOT, TEXT = "#root", "#text"

# Standard HTML block-level elements. All other elements are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section select summary table
    tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is skipped because it is never page text.
_NON_TEXT_TAGS = (
    "script style title textarea template noscript noframes iframe svg".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block except a form control also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
_CONTROL_TAGS = ("button", "label", "select")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TAG = rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?"
_COMMENT = r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?"
_MARKUP = re.compile(f"{_TAG}|{_COMMENT}", re.DOTALL)
_END_TAGS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_TEXT_TAGS
}


class DomForest:
    """DOM nodes for a batch of pages in document order: each page's root, block elements and text runs.

    The subtree of node ``i`` is the index range ``[i, ends[i])``. A root is its own parent. Text runs
    have character references decoded and whitespace collapsed, and are never empty.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[list] = []
        for page in pages:
            _PageReader(nodes).read(page)
        self.tags, self.attributes, self.texts, *numeric_columns = zip(*nodes)
        self.parents, self.link_chars, self.inline_tags, self.ends = np.array(
            numeric_columns
        )
        self.numbers = np.arange(len(nodes))
        self.roots = np.flatnonzero(self.parents == self.numbers)

    @cached_property
    def pages(self) -> np.ndarray:
        return np.cumsum(self.parents == self.numbers) - 1

    @cached_property
    def chars(self) -> np.ndarray:
        return np.fromiter(map(len, self.texts), np.int64, len(self.texts))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors. The values must be whole numbers."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])


class _PageReader:
    def __init__(self, nodes: list[list]):
        self._nodes = nodes
        self._open = [len(nodes)]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._inline_tags = 0
        nodes.append([ROOT, "", "", len(nodes), 0, 0, None])

    def read(self, page: str) -> None:
        position = 1 if page.startswith("\ufeff") else 0
        while markup := _MARKUP.search(page, position):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in _END_TAGS and not attributes.endswith("/"):
                position = _END_TAGS[tag].search(page, position).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(page[position:])
        self._end_run()
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if text:
            self._run.append(unescape(text))
            if self._in_link:
                self._link_chars += len(self._run[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (innermost := self._nodes[self._open[-1]][0]) in tags_to_close
                or innermost == "p"
                and tag not in _CONTROL_TAGS
            ):
                self._close()
            self._nodes.append([tag, attributes, "", self._open[-1], 0, 0, None])
            self._open.append(len(self._nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self._run.append(" ")
        else:
            self._inline_tags += 1
            self._in_link = (
                "href" in attributes.lower() if tag == "a" else self._in_link
            )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            target_count = self._open_tags[tag] - 1
            while self._open_tags[tag] > target_count >= 0:
                self._close()
        elif tag == "a":
            self._in_link = False

    def _close(self) -> None:
        node = self._nodes[self._open.pop()]
        node[-1] = len(self._nodes)
        self._open_tags[node[0]] -= 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            link_chars = min(self._link_chars, len(text))
            self._nodes.append(
                [
                    TEXT,
                    "",
                    text,
                    self._open[-1],
                    link_chars,
                    self._inline_tags,
                    len(self._nodes) + 1,
                ]
            )
        self._run, self._link_chars, self._inline_tags = [], 0, 0
