"""Compute numeric features for each DOM node from its tag, attributes, subtree density, depth, siblings and position."""

import re
from functools import lru_cache

import numpy as np

from tallyhouse.llm.arrays import run_starts
from tallyhouse.llm.pages.dom import TEXT, DomForest

# Keywords that commonly identify page sections in class, id and role attributes.
ATTRIBUTE_WORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar",
    "frame": "banner bottom colophon contentinfo copyright foot footer head header legal masthead top topbar",
    "side": "aside complementary popular rail recommended related share sharing side sidebar social trending widget",
    "advert": "ad ads advert advertisement advertising adverts promo promoted promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr login modal newsletter notice popup search signup subscribe",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses",
}
# HTML tags grouped by semantic role.
TAG_GROUPS = {
    "text": TEXT,
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "inset": "blockquote figcaption figure pre",
    "division": "div section",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "aside button dialog fieldset footer label menu nav select",
    "form": "form",
}
FLAGS = (
    *(f"tag_{name}" for name in TAG_GROUPS),
    *(f"named_{name}" for name in ATTRIBUTE_WORDS),
    "hidden",
    "has_name",
)
BOILERPLATE_FLAGS = (
    "tag_furniture",
    "tag_form",
    "hidden",
    *(f"named_{name}" for name in list(ATTRIBUTE_WORDS)[1:]),
)

_NAME_ATTRIBUTES = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""(?:^|[\s"'])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*["']?true""",
    re.IGNORECASE,
)
_TAG_SETS, _WORD_SETS = (
    [set(words.split()) for words in groups.values()]
    for groups in (TAG_GROUPS, ATTRIBUTE_WORDS)
)


def node_features(forest: DomForest) -> dict[str, np.ndarray]:
    """Return per-node feature arrays keyed by name. A page's features are independent of other pages in the batch."""
    bitmasks, signatures = np.array(
        list(map(_encode_element, forest.tags, forest.attributes))
    ).T
    flags = {name: bitmasks >> bit & 1 for bit, name in enumerate(FLAGS)}
    non_link_chars = forest.chars - forest.link_chars
    densities = _density_features(forest, flags, non_link_chars)
    inherited = {f"inside_{name}": forest.above(flags[name]) for name in FLAGS[1:]}
    is_boilerplate = np.max([flags[name] for name in BOILERPLATE_FLAGS], axis=0)
    # Some pages wrap all their content in a form or an element with a sidebar class. Don't treat these as boilerplate.
    is_wrapper = (densities["titles_below"] > 0) & (densities["page_share"] > 0.3)
    boilerplate_depth = forest.above(is_boilerplate * ~is_wrapper)
    return {
        **flags,
        **inherited,
        **densities,
        "set_apart": boilerplate_depth,
        **_sibling_features(forest, signatures, densities),
        **_position_features(
            forest,
            flags,
            non_link_chars * (boilerplate_depth == 0),
            signatures,
            densities,
        ),
    }


@lru_cache(maxsize=20_000)
def _encode_element(tag: str, attributes: str) -> tuple[int, int]:
    """Return an element's flag bitmask and a signature hashed from its tag and class, id, role and itemprop words."""
    words = {
        word.lower()
        for word in _NAME_WORDS.findall(" ".join(_NAME_ATTRIBUTES.findall(attributes)))
    }
    flags = [
        *(tag in group for group in _TAG_SETS),
        *(words & group for group in _WORD_SETS),
    ]
    flags += [_HIDDEN.search(attributes), words]
    signature = int.from_bytes(" ".join([tag, *sorted(words)]).encode()) % (2**31 - 1)
    return sum(1 << bit for bit, flag in enumerate(flags) if flag), signature


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _density_features(
    forest: DomForest, flags: dict[str, np.ndarray], non_link_chars: np.ndarray
) -> dict[str, np.ndarray]:
    chars = forest.below(forest.chars)
    runs = forest.below(flags["tag_text"])
    subtree_non_link_chars = forest.below(non_link_chars)
    punctuation_counts = np.array(
        [text.count(".") + text.count(",") for text in forest.texts]
    )
    has_copyright = np.array(["©" in text for text in forest.texts])
    return dict(
        chars=chars,
        runs=runs,
        chars_per_run=_safe_ratio(chars, runs),
        chars_per_tag=_safe_ratio(chars, forest.below(forest.inline_tags + 1)),
        link_density=_safe_ratio(chars - subtree_non_link_chars, chars),
        punctuation_density=_safe_ratio(forest.below(punctuation_counts), chars),
        copyright_density=_safe_ratio(forest.below(has_copyright), runs),
        paragraph_density=_safe_ratio(
            forest.below(forest.chars * flags["tag_paragraph"][forest.parents]), chars
        ),
        controls_per_run=_safe_ratio(
            forest.below(flags["tag_furniture"] + flags["tag_form"]), runs
        ),
        titles_below=forest.below(flags["tag_title"]),
        page_share=_safe_ratio(
            subtree_non_link_chars, subtree_non_link_chars[forest.roots][forest.pages]
        ),
    )


def _sibling_features(
    forest: DomForest, signatures: np.ndarray, densities: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    parents = forest.parents
    chars = densities["chars"]
    link_density = densities["link_density"]
    _, group_ids, group_sizes = np.unique(
        parents << 31 | signatures, return_inverse=True, return_counts=True
    )
    has_next = forest.ends < forest.ends[parents]
    next_sibling = np.where(has_next, forest.ends, forest.numbers)
    previous_sibling = forest.numbers.copy()
    previous_sibling[next_sibling[has_next]] = forest.numbers[has_next]
    return dict(
        siblings=np.bincount(parents)[parents],
        alike_siblings=group_sizes[group_ids],
        alike_share=_safe_ratio(
            np.bincount(group_ids, chars)[group_ids], chars[parents]
        ),
        parent_share=_safe_ratio(chars, chars[parents]),
        parent_link_density=link_density[parents],
        grandparent_link_density=link_density[parents[parents]],
        preceding_link_density=link_density[previous_sibling],
        following_link_density=link_density[next_sibling],
    )


def _position_features(
    forest: DomForest,
    flags: dict[str, np.ndarray],
    content_chars: np.ndarray,
    signatures: np.ndarray,
    densities: dict[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Compute node positions relative to the page's title and core (the element directly containing the most text)."""
    parents = forest.parents
    node_ids = forest.numbers
    pages = forest.pages
    num_nodes = len(forest.numbers)
    depth = forest.above(np.ones(num_nodes))
    is_text_block = (flags["tag_paragraph"] | (forest.ends == node_ids + 2)).astype(
        bool
    )
    containers = np.where(is_text_block[parents], parents[parents], parents)
    core = _argmax_per_page(
        forest,
        np.bincount(containers, content_chars, num_nodes)
        * (1 + 2 * (densities["titles_below"] > 0)),
    )
    title = _argmax_per_page(
        forest, flags["tag_title"] * (1 + forest.above(_contains_node(forest, core)))
    )
    features = {"depth": depth, "page_has_title": flags["tag_title"][title]}
    for name in ("tag_article", "tag_main"):
        features[f"page_has_{name}"] = forest.below(flags[name])[forest.roots][pages]
    for name, target_ids in dict(core=core, title=title).items():
        contains_target = _contains_node(forest, target_ids)
        common_ancestor_depth = forest.above(contains_target)
        features[f"holds_{name}"] = contains_target
        features[f"steps_up_from_{name}"] = depth[target_ids] - common_ancestor_depth
        features[f"steps_down_from_{name}"] = depth - common_ancestor_depth
        features[f"follows_{name}"] = node_ids > target_ids
    # A branch is a subtree off the root-to-core path. Its nodes usually share the same label.
    is_branch_root = (features["holds_core"][parents] > features["holds_core"]).astype(
        bool
    )
    branch_roots = np.where(
        features["holds_core"],
        node_ids,
        np.maximum.accumulate(node_ids * is_branch_root),
    )
    _, group_ids = np.unique(parents << 31 | signatures, return_inverse=True)
    chars = densities["chars"]
    features["branch_alike_share"] = _safe_ratio(
        np.bincount(group_ids, chars)[group_ids], chars[parents]
    )[branch_roots]
    features |= {
        f"branch_{name}": flags[name][branch_roots]
        for name in ("tag_division", "has_name")
    }
    names = (
        "link_density",
        "runs",
        "chars_per_run",
        "page_share",
        "titles_below",
        "controls_per_run",
    )
    return features | {
        f"branch_{name}": densities[name][branch_roots]
        for name in (*names, "paragraph_density")
    }


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the index of the highest-scoring node on its page, breaking ties by document order."""
    ranking = np.lexsort((-scores, forest.pages))
    return ranking[run_starts(forest.pages)][forest.pages]


def _contains_node(forest: DomForest, target_ids: np.ndarray) -> np.ndarray:
    return ((forest.numbers <= target_ids) & (target_ids < forest.ends)).astype(
        np.int64
    )
