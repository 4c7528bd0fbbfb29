"""Extract the main text of web pages by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, discounted by its proportion of links. The node with the
highest sum of child densities is the content root. The minimum density on its path to the body is
the threshold that any additional content must meet.

Density alone cannot distinguish a long comment or cookie notice from a short article, so semantic
markup is also used. Boilerplate gets zero density, and a declared article is kept in full and
preferred over any single text block. Multi-block content is scored by density, whether declared or
not. Pages are processed independently, so no shuffle is needed.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from shelfwise.llm.html_tree import TEXT, Node, parse_html
from shelfwise.llm.workers import apply_text_udf

# Without this floor, the base of the density's logarithm would be 1 on a page with no links.
MIN_LINK_RATIO = 0.05
# An element with multiple links and a link text ratio above this is treated as a link list.
LINK_LIST_RATIO = 0.7
# A declared article with no headline is a teaser below this fraction of the maximum density sum.
TEASER_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column by applying `main_text_column` to ``html``."""
    return pages.withColumn("text", main_text_column("html"))


def main_text_column(html: Column | str) -> Column:
    """Extract a full page's content blocks as single-spaced plain text, in document order.

    The result is an empty string for null pages and pages that contain only boilerplate.
    """
    return apply_text_udf(_extract_main_text_batch, html, "string")


def html_to_main_text(html: str) -> str:
    page = PageDensities(parse_html(html))
    content_mask = page.content()
    return " ".join(
        node.text for node, keep in zip(page.nodes, content_mask) if keep and node.text
    )


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, discounted for links given the page-wide link text ratio."""
    if not chars:
        return 0.0
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars
        / tags
        * math.log(max(inverse_link_ratio, 1), math.log(link_penalty + math.e))
    )


class PageDensities:
    """Per-node densities and density sums, stored in lists parallel to ``nodes``."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.chars = self._subtree_totals([len(node.text) for node in nodes])
        self.link_chars = self._subtree_totals([node.link_chars for node in nodes])
        self.links = self._subtree_totals([node.links for node in nodes])
        self.headlines = self._subtree_totals([node.tag == "h1" for node in nodes])
        tag_counts = self._subtree_totals(
            [node.links + (node.tag != TEXT) for node in nodes]
        )
        page_link_ratio = max(
            self.link_chars[0] / max(self.chars[0], 1), MIN_LINK_RATIO
        )

        self.excluded = [False] * len(nodes)
        # Index of the innermost declared content element containing each node, or 0 if none.
        self.article = [0] * len(nodes)
        self.density = [0.0] * len(nodes)
        self.density_sum = [0.0] * len(nodes)
        for idx, node in enumerate(nodes):
            self.excluded[idx] = self.excluded[node.parent] or self._is_furniture(idx)
            self.article[idx] = (
                idx if node.is_declared_content else self.article[node.parent]
            )
            if not self.excluded[idx]:
                self.density[idx] = composite_density(
                    self.chars[idx],
                    tag_counts[idx] + (node.tag == TEXT),
                    self.link_chars[idx],
                    self.links[idx],
                    page_link_ratio,
                )
                self.density_sum[node.parent] += self.density[idx] if idx else 0

    def content(self) -> list[bool]:
        """Return a boolean mask of the nodes that belong to the main content."""
        dense_roots, articles = self._selection()
        roots = dense_roots | articles
        content_mask = [False] * len(self.nodes)
        for idx, node in enumerate(self.nodes):
            if node.tag == TEXT and content_mask[node.parent]:
                content_mask[idx] = True
            elif (
                articles
                and node.tag == "h1"
                and self.nodes[node.parent].tag == "header"
            ):
                content_mask[idx] = self.nodes[node.parent].parent in articles
            elif idx in roots or content_mask[node.parent]:
                is_link_list = idx not in roots and self._is_link_list(idx)
                content_mask[idx] = not self.excluded[idx] and not is_link_list
        return content_mask

    def _selection(self) -> tuple[set[int], set[int]]:
        """Return the subtree roots selected by density and the declared articles to keep in full."""
        indices = range(len(self.nodes))
        densest = self._heart(indices)
        min_density_sum = TEASER_RATIO * self.density_sum[densest]
        declared = [
            idx for idx in indices if self.article[idx] and not self.excluded[idx]
        ]
        high_density = {
            idx for idx in declared if self.density_sum[idx] >= min_density_sum
        }
        with_headline = {idx for idx in declared if self.headlines[self.article[idx]]}
        if not high_density and not with_headline:
            return self._dense_subtrees(densest), set()

        best_declared = self._heart(sorted(high_density | with_headline))
        article_idx = self._article_around(best_declared)
        outside_candidates = self._stories_beside(article_idx)
        if densest in outside_candidates:
            dense_roots = self._dense_subtrees(densest)
            if best_declared not in high_density and self._has_undeclared_headline(
                densest
            ):
                return dense_roots, set()
            selected_roots = dense_roots
        else:
            dense_roots = self._dense_subtrees(best_declared)
            selected_roots = dense_roots & outside_candidates
        articles = map(
            self._article_around,
            high_density | dense_roots.intersection(declared) | {best_declared},
        )
        parent = self.nodes[article_idx].parent
        return selected_roots, {
            idx for idx in articles if self.nodes[idx].parent == parent
        }

    def _heart(self, indices: Iterable[int]) -> int:
        """Return the node with the highest density sum, taking the first, outermost one on ties."""
        return max(indices, key=self.density_sum.__getitem__)

    def _stories_beside(self, article_idx: int) -> set[int]:
        """Return nodes that have multiple blocks, and most of their text, outside the article."""
        is_inside = [False] * len(self.nodes)
        inside_chars, outside_chars = [0] * len(self.nodes), [0] * len(self.nodes)
        for idx, node in enumerate(self.nodes):
            is_inside[idx] = idx == article_idx or is_inside[node.parent]
            if self.density[idx]:
                (inside_chars if is_inside[idx] else outside_chars)[idx] = len(
                    node.text
                )
        block_counts = self._subtree_totals([chars > 0 for chars in outside_chars])
        inside_chars, outside_chars = self._subtree_totals(
            inside_chars
        ), self._subtree_totals(outside_chars)
        return {
            idx
            for idx, n in enumerate(block_counts)
            if n > 1 and outside_chars[idx] > inside_chars[idx]
        }

    def _has_undeclared_headline(self, idx: int) -> bool:
        """Check the node's subtree and siblings for an ``h1`` outside all declared content."""
        undeclared_h1 = [
            node.tag == "h1" and not article_idx
            for node, article_idx in zip(self.nodes, self.article)
        ]
        parents = {
            node.parent
            for node, is_undeclared in zip(self.nodes, undeclared_h1)
            if is_undeclared
        }
        return (
            self.nodes[idx].parent in parents
            or self._subtree_totals(undeclared_h1)[idx] > 0
        )

    def _article_around(self, idx: int) -> int:
        """Return the node's declared content element, or the ``article`` that wraps that element."""
        inner = self.article[idx]
        outer = self.article[self.nodes[inner].parent]
        return outer if self.nodes[outer].tag == "article" else inner

    def _dense_subtrees(self, content_root: int) -> set[int]:
        """Traverse nodes meeting the threshold and select each subtree's top node by density sum."""
        threshold, idx = self.density[0], content_root
        while idx:
            threshold = min(threshold, self.density[idx])
            idx = self.nodes[idx].parent
        best_in_subtree = list(range(len(self.nodes)))
        for idx in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[idx].parent
            candidates = best_in_subtree[parent], best_in_subtree[idx]
            best_in_subtree[parent] = max(
                candidates, key=lambda i: (self.density_sum[i], -i)
            )
        visited, roots = {0}, {content_root}
        for idx, node in enumerate(self.nodes):
            if node.parent in visited and self.density[idx] >= threshold:
                visited.add(idx)
                roots.add(best_in_subtree[idx])
            elif node.tag == "h1" and node.parent == self.nodes[content_root].parent:
                roots.add(idx)
        return roots

    def _is_furniture(self, idx: int) -> bool:
        """Check for boilerplate, exempting wrappers around the headline and most of the page."""
        node = self.nodes[idx]
        wraps_page = self.headlines[idx] and 2 * self.chars[idx] > self.chars[0]
        return node.is_furniture and not (wraps_page and node.tag != "header")

    def _is_link_list(self, idx: int) -> bool:
        mostly_links = self.link_chars[idx] > LINK_LIST_RATIO * self.chars[idx]
        return mostly_links and self.links[idx] > 1

    def _subtree_totals(self, values: list[int]) -> list[int]:
        for idx in range(len(values) - 1, 0, -1):
            values[self.nodes[idx].parent] += values[idx]
        return values


def _extract_main_text_batch(pages: list[bytes]) -> list[str]:
    return [
        html_to_main_text(page.decode("utf-8-sig", errors="replace")) for page in pages
    ]
