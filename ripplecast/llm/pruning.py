"""Prune boilerplate from a page layout, using site-wide node importance to find the article content."""

from dataclasses import dataclass, field

from ripplecast.llm.dom import (
    DECLARED,
    HEADING_TAGS,
    HIDDEN,
    HINTED,
    MAIN_TAGS,
    PLAIN,
    PROSE_TAGS,
)

# Decay factor applied to the weight of a node's children for each additional style of the node.
ATTENUATION = 0.9
DOMINANT_SHARE = 2 / 3
MAX_LINK_SHARE = 0.5
# Importance multiplier for nodes whose name suggests boilerplate. Text that varies enough outweighs the penalty.
BOILERPLATE_HINT_PRIOR = 0.75
_TABLE_TAGS = frozenset(["tr", "td", "th"])


@dataclass(slots=True)
class Branch:
    """A site style tree node, with the subtree statistics computed by ``weigh``."""

    parent: int
    tag: str
    is_named: bool
    suspicion: int
    n_pages: int
    n_styles: float
    presentation: float
    content: float
    chars: float
    link_chars: float

    children: list["Branch"] = field(default_factory=list)
    importance: float = 0.0
    peak: float = 0.0
    mass: float = 0.0
    holds_title: bool = False
    holds_main: bool = False

    def weigh(self) -> None:
        """Compute the composite ``importance``, the subtree's ``peak`` score and its weighted text length (``mass``).

        Must be called on the children first.
        """
        own_mass = self.content * self.chars
        self.mass = own_mass + sum(child.mass for child in self.children)
        weighted_sum = own_mass * self.content + sum(
            child.mass * child.importance for child in self.children
        )
        weight = ATTENUATION ** (self.n_styles - 1)
        self.importance = (
            (1 - weight) * self.presentation + weight * weighted_sum / self.mass
            if self.mass
            else 0.0
        )
        self.peak = max(
            self.importance, self.content, *(child.peak for child in self.children)
        )
        self.chars += sum(child.chars for child in self.children)
        self.link_chars += sum(child.link_chars for child in self.children)
        self.holds_title |= any(child.holds_title for child in self.children)
        self.holds_main = self.tag in MAIN_TAGS or any(
            child.holds_main for child in self.children
        )

    def trunk(self, threshold: float) -> "Branch | None":
        """Return the child that contains the whole article, or None if the article is rooted at this node."""
        containers = [
            child
            for child in self.children
            if child.tag not in PROSE_TAGS and child.peak >= threshold
        ]
        if self.tag == "article" or not containers:
            return None
        best = max(
            containers,
            key=lambda child: (child.holds_main and child.holds_title, child.mass),
        )
        if best.holds_main and best.holds_title:
            return best
        if best.holds_main or best.holds_title:
            return best if 2 * best.mass >= self.mass else None
        has_prose = any(
            child.tag in PROSE_TAGS and child.peak >= threshold
            for child in self.children
        )
        return (
            best
            if best.children
            and not has_prose
            and best.mass >= DOMINANT_SHARE * self.mass
            else None
        )

    def without_threads(self) -> list["Branch"]:
        """Return the children, excluding record lists (such as comment threads) that follow longer paragraph text.

        Lists are detected by structure rather than name: they hold only containers, whose count varies by page.
        """
        retained, prose_mass = [], 0.0
        for child in self.children:
            prose_mass += child.mass if child.tag == "p" else 0
            records = [
                record
                for record in child.children
                if record.tag in ("div", "article") and record.children
            ]
            is_list = (
                child.tag == "div"
                and child.presentation > 0
                and 0 < len(records) == len(child.children)
            )
            if not is_list or child.mass >= prose_mass:
                retained.append(child)
        return retained


def _override_boilerplate_labels(nodes: list[Branch], min_importance: float) -> None:
    """Relabel declared boilerplate when text variation across the site indicates that it is content.

    This covers two cases: a wrapper, such as a form or an element with class ``sidebar-left``, that contains the
    headline and most of the varying text; and a header that contains the only headline that changes between pages.
    """
    suspicions = [PLAIN] * len(nodes)
    for i, node in enumerate(nodes):
        suspicions[i] = max(node.suspicion, suspicions[node.parent])
    is_title = [node.tag == "h1" and node.content >= min_importance for node in nodes]
    has_content_title = any(
        title and suspicion < DECLARED for title, suspicion in zip(is_title, suspicions)
    )

    mass = [
        node.content * node.chars * (suspicion < HIDDEN)
        for node, suspicion in zip(nodes, suspicions)
    ]
    has_article_start = [node.tag in ("h1", "main") for node in nodes]
    total_mass = sum(mass)
    has_sole_title = [
        title and node.n_pages > 1 and not has_content_title
        for title, node in zip(is_title, nodes)
    ]
    for i, node in reversed(list(enumerate(nodes))[1:]):
        mass[node.parent] += mass[i]
        has_article_start[node.parent] |= has_article_start[i]
        has_sole_title[node.parent] |= has_sole_title[i]
        if (
            node.suspicion == DECLARED
            and has_article_start[i]
            and 2 * mass[i] > total_mass
            and node.tag != "header"
        ):
            node.suspicion = PLAIN
        elif node.suspicion == DECLARED and has_sole_title[i]:
            node.suspicion = HINTED


def content_node_mask(nodes: list[Branch], min_importance: float) -> list[bool]:
    """Return whether each node's own text belongs to the article. ``nodes`` must list parents before children.

    A branch is pruned when nothing in it reaches ``min_importance`` times the highest text importance on the page.
    Link text scores zero, except in headings. Declared boilerplate also scores zero unless its label is overridden,
    since rotating adverts vary as much as articles do. Branches off the path to the article root, such as comments,
    are pruned unless they contain the headline. Table cells and unnamed elements within an important part of the
    article, such as a subheading that appears on every page, are kept or pruned with their parent.
    """
    for node in nodes:
        if node.tag not in HEADING_TAGS and node.chars:
            node.content *= 1 - node.link_chars / node.chars
    _override_boilerplate_labels(nodes, min_importance)
    for node in nodes[1:]:
        node.suspicion = max(node.suspicion, nodes[node.parent].suspicion)
        node.content *= {PLAIN: 1, HINTED: BOILERPLATE_HINT_PRIOR}.get(
            node.suspicion, 0
        )
        if node.suspicion < DECLARED:
            nodes[node.parent].children.append(node)
    threshold = min_importance * max(node.content for node in nodes) or min_importance
    for node in reversed(nodes):
        node.holds_title = node.tag == "h1" and node.content >= threshold
        node.weigh()

    article, stack = nodes[0], []
    while main_child := article.trunk(threshold):
        if not main_child.holds_title:
            stack += [child for child in article.children if child.holds_title]
        article = main_child
    content_ids, stack = set(), [*stack, article]
    while stack:
        node = stack.pop()
        is_plain = (
            not node.is_named or node.tag in _TABLE_TAGS
        ) and node.link_chars <= MAX_LINK_SHARE * node.chars
        is_exempt = (
            is_plain
            and node.tag != "div"
            and node is not article
            and article is not nodes[0]
        )
        if node.peak >= threshold or is_exempt:
            stack += node.without_threads()
            if node.content >= threshold or is_exempt:
                content_ids.add(id(node))
    return [id(node) in content_ids for node in nodes]
