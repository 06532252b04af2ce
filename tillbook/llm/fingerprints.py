"""Document fingerprints as Merkle trees over paragraphs and sections, using built-in SQL functions.

Paragraphs are delimited by line feeds. A section ends at a blank line or at a paragraph selected by
its hash (content-defined chunking), so text without blank lines is still split into sections and an
insertion affects only one of them. Equal root hashes imply equal texts; otherwise, the differing
subtrees locate the edits.

Both public functions take and return columns, so they can be used alongside any other columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.expressions import as_column, let, whole_text


def build_merkle_tree(text: Column | str, section_paragraphs: int = 8) -> Column:
    """Build the text's Merkle tree as `(root, n_chars, sections[(hash, number, paragraphs)])`.

    Each paragraph is `(hash, number, n_chars)`. Hashes are hex-encoded SHA-256, and numbering is
    1-based across the whole text. Hashing is sensitive to whitespace and case, and the text is
    never truncated. Null is treated as the empty string, which produces one empty paragraph.

    Args:
        text: The text to fingerprint.
        section_paragraphs: Average number of paragraphs per section when there are no blank lines.
    """

    def build_leaf(paragraph: Column, index: Column) -> Column:
        return F.struct(
            _node_hash("paragraph", paragraph).alias("hash"),
            (index + 1).alias("number"),
            F.length(paragraph).alias("n_chars"),
        )

    def build_root(sections: Column) -> Column:
        return F.struct(
            _node_hash("root", F.array_join(sections["hash"], "")).alias("root"),
            (_total_chars(F.flatten(sections["paragraphs"])) - 1).alias("n_chars"),
            sections.alias("sections"),
        )

    leaves = F.transform(F.split(whole_text(text), "\n"), build_leaf)
    return let(
        let(leaves, lambda bound: _build_sections(bound, section_paragraphs)),
        build_root,
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two Merkle trees and return `(equal, likeness, removed, added)`.

    `removed` and `added` list `(section, paragraph, n_chars)` for paragraphs found only in the old
    or the new tree, respectively. Only sections whose hashes differ are expanded. `likeness` is the
    fraction of both texts in unchanged paragraphs, from 0 to 1. Moving or duplicating a paragraph
    changes the root but may produce an empty diff. Runs in O(n log n) for n paragraphs.
    """

    def diff_paragraphs(trees: Column) -> Column:
        old_sections = trees[0]["sections"]
        new_sections = trees[1]["sections"]
        candidates = F.array(
            _flatten_paragraphs(_find_unmatched_nodes(old_sections, new_sections)),
            _flatten_paragraphs(_find_unmatched_nodes(new_sections, old_sections)),
        )
        return let(
            candidates,
            lambda c: F.array(
                _find_unmatched_nodes(c[0], c[1]), _find_unmatched_nodes(c[1], c[0])
            ),
        )

    def build_report(trees: Column, changes: Column) -> Column:
        total_chars = trees[0]["n_chars"] + trees[1]["n_chars"] + 2
        return F.struct(
            (trees[0]["root"] == trees[1]["root"]).alias("equal"),
            (1 - _total_chars(F.flatten(changes)) / total_chars).alias("likeness"),
            F.transform(changes[0], lambda change: change.dropFields("hash")).alias(
                "removed"
            ),
            F.transform(changes[1], lambda change: change.dropFields("hash")).alias(
                "added"
            ),
        )

    return let(
        F.array(as_column(old), as_column(new)),
        lambda trees: let(
            diff_paragraphs(trees), lambda changes: build_report(trees, changes)
        ),
    )


def _node_hash(level: str, content: Column) -> Column:
    """Hash content with a level prefix, so that text cannot collide with a list of child hashes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _total_chars(paragraphs: Column) -> Column:
    """Sum the paragraph lengths, adding one character per line ending."""
    return F.aggregate(
        paragraphs["n_chars"], F.lit(0).cast("bigint"), lambda acc, n: acc + n + 1
    )


def _build_sections(leaves: Column, section_paragraphs: int) -> Column:
    def is_section_end(leaf: Column) -> Column:
        is_hash_boundary = F.crc32(leaf["hash"]) % section_paragraphs == 0
        return (
            (leaf["n_chars"] == 0)
            | is_hash_boundary
            | (leaf["number"] == F.size(leaves))
        )

    def build_section(ends: Column, index: Column) -> Column:
        previous_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
        return let(
            F.slice(leaves, previous_end + 1, F.get(ends, index) - previous_end),
            lambda paragraphs: F.struct(
                _node_hash("section", F.array_join(paragraphs["hash"], "")).alias(
                    "hash"
                ),
                (index + 1).alias("number"),
                paragraphs.alias("paragraphs"),
            ),
        )

    return let(
        F.filter(leaves, is_section_end)["number"],
        lambda ends: F.transform(ends, lambda _, index: build_section(ends, index)),
    )


def _flatten_paragraphs(sections: Column) -> Column:
    def add_location(section: Column, leaf: Column) -> Column:
        return F.struct(
            leaf["hash"].alias("hash"),
            section["number"].alias("section"),
            leaf["number"].alias("paragraph"),
            leaf["n_chars"].alias("n_chars"),
        )

    return F.flatten(
        F.transform(
            sections,
            lambda s: F.transform(s["paragraphs"], lambda p: add_location(s, p)),
        )
    )


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash is not in `other_nodes`, preserving their order.

    Uses a sort-based anti join, since a lookup per node would take quadratic time. Both sides are
    sorted together, with `other_nodes` first on ties. A run of equal hashes is unmatched if its
    first entry comes from `nodes`.
    """

    def make_entry(node: Column, position: Column) -> Column:
        return F.struct(node["hash"].alias("hash"), position.alias("place"))

    def find_unmatched_positions(entries: Column) -> Column:
        def get_unmatched_run(start: Column, end: Column) -> Column:
            positions = F.slice(entries, start + 1, end - start)["place"]
            return F.when(F.get(entries, start)["place"] > 0, positions)

        offsets = F.filter(
            F.sequence(F.lit(0), F.size(entries)),
            lambda i: ~F.equal_null(
                F.get(entries, i)["hash"], F.get(entries, i - 1)["hash"]
            ),
        )
        runs = let(
            offsets,
            lambda starts: F.transform(
                starts, lambda s, i: get_unmatched_run(s, F.get(starts, i + 1))
            ),
        )
        return F.sort_array(F.flatten(F.array_compact(runs)))

    entries = F.concat(
        F.transform(other_nodes, lambda other: make_entry(other, F.lit(0))),
        F.transform(nodes, lambda node, index: make_entry(node, index + 1)),
    )
    positions = let(F.sort_array(entries), find_unmatched_positions)
    return F.transform(positions, lambda position: F.element_at(nodes, position))
