"""A Merkle manifest of a dataset: one hash for all rows, and for each row a proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.operators.sequence import prefix_totals
from pitchline.sources.scratch import stored

#: Children of a node.
FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(fields: Sequence[str]) -> str:
    """SQL for the hash of a row: each field as its length in bytes, a colon and its value, or as a dash if null."""
    parts = ", ".join(f"coalesce(concat(octet_length(CAST(`{f}` AS STRING)), ':', `{f}`), '-')" for f in fields)
    return f"sha2(concat({parts}), 256)"


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Levels of the trees over ``nodes`` (tree, position, node: struct with a hash), from the lowest to the roots.

    A row of a level is a parent, (tree, position, hash), with its children in the columns
    ``child0`` to ``child7``. Where a tree has one node only, that node's hash is passed on.
    """
    levels = []
    while True:
        slots = [F.expr(f"max(IF(position % {FANOUT} = {i}, node, NULL)) AS child{i}") for i in range(FANOUT)]
        hashes = ", ".join(f"child{i}.hash" for i in range(FANOUT))
        parents = nodes.groupBy("tree", F.expr(f"position div {FANOUT} AS parent")).agg(*slots)
        parents = parents.withColumnRenamed("parent", "position").selectExpr(
            "*",
            "position = 0 AND child1 IS NULL AS alone",
            f"IF(position = 0 AND child1 IS NULL, child0.hash, sha2(concat_ws('', {hashes}), 256)) AS hash",
        )
        levels.append(stored(parents, "tree-level"))
        if levels[-1].where("position > 0").isEmpty():
            return levels
        nodes = levels[-1].selectExpr("tree", "position", "struct(hash) AS node")


def _children(parents: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The children of ``parents``, with their parent's ``path`` below one more step: the siblings before and after them."""
    steps = []
    for i in range(FANOUT):
        before = ", ".join(["''", *[f"child{j}.hash" for j in range(i)]])
        after = ", ".join(["''", *[f"child{j}.hash" for j in range(i + 1, FANOUT)]])
        step = f"struct(concat_ws('', {before}) AS before, concat_ws('', {after}) AS after)"
        steps.append(f"struct({i} AS slot, child{i} AS node, {step} AS step)")
    present = f"filter(array({', '.join(steps)}), c -> c.node IS NOT NULL)"
    return parents.selectExpr(*carried, "tree", "position", "path", "alone", f"inline({present})").selectExpr(
        *carried, "tree", f"{FANOUT} * position + slot AS position", "node", "IF(alone, path, concat(array(step), path)) AS path"
    )


def _with_paths(levels: list[DataFrame], roots: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The lowest nodes of all trees with the steps from each to the end of its tree's path in ``roots`` (tree, path)."""
    nodes = roots.selectExpr("*", "0L AS position")
    for parents in reversed(levels):
        above = nodes.selectExpr(*carried, "tree AS above_tree", "position AS above_position", "path")
        joined = parents.join(above, F.expr("tree <=> above_tree AND position = above_position"))
        nodes = _children(joined, carried)
    return nodes


def folded(leaf: str, path: str = "path") -> str:
    """SQL for the root that follows from a row's hash and the siblings along its path."""
    return f"aggregate({path}, {leaf}, (hash, step) -> sha2(concat(step.before, hash, step.after), 256))"


def manifest(
    documents: DataFrame,
    found: Mapping[str, str] | None = None,
    group: str = "lang",
    order: str = "doc_id",
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, found_leaf) of every row of ``documents``.

    ``leaf`` is the hash of the row's ``fields``. The rows of each ``group``, in the order of
    ``order``, are the leaves of a tree whose nodes hash up to FANOUT consecutive children;
    ``subroot`` is its root. The subroots, ordered by group, make the tree of ``root`` in the same
    way. ``path`` holds the hashes before and after the row's own at every step up to ``root``.
    ``found`` names columns that hold what was found later in place of a field, and
    ``found_leaf`` is the row's hash with these.

    Conditional aggregates spread the children of a node into one column per slot, so a hash is
    one concatenation and a sibling list is the same without the own slot. Rows are numbered in
    pieces of their order, so a group may hold most of the table.

    A null group comes first and is a group like any other; a null ``order`` comes first in its
    group. Rows that are equal in ``order`` are ordered by their hash, and repeated rows are
    leaves of their own. Other columns are left out; an empty table gives no rows.
    """
    later = [(found or {}).get(f, f) for f in fields]
    leaves = documents.selectExpr(
        f"`{group}` AS tree", f"`{order}` AS id", f"{row_hash(fields)} AS hash", f"{row_hash(later)} AS found_hash"
    )
    leaves = stored(leaves, "leaves")  # sorting by range reads its input twice
    leaves = prefix_totals(leaves, ["tree"], ["id", "hash"], {"position": "1L"}, inclusive=False, ties=["found_hash"])
    levels = _levels(leaves.selectExpr("tree", "position", "struct(id, hash, found_hash) AS node"))
    groups = levels[-1].selectExpr("0 AS whole", "tree AS member", "hash")
    groups = prefix_totals(groups, ["whole"], ["member"], {"position": "1L"}, inclusive=False)
    upper = _levels(groups.selectExpr("whole AS tree", "position", "struct(member, hash) AS node"))
    none = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"
    subroots = _with_paths(upper, upper[-1].selectExpr("hash AS root", "tree", f"{none} AS path"), ["root"])
    trees = subroots.selectExpr("root", "node.hash AS subroot", "node.member AS tree", "path")
    return _with_paths(levels, trees, ["root", "subroot"]).selectExpr(
        f"node.id AS `{order}`", "node.hash AS leaf", "subroot", "root", "path", "node.found_hash AS found_leaf"
    )


def audit(documents: DataFrame, found: Mapping[str, str] | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row; see ``manifest``.

    ``proof_sha256`` is the hash of all siblings on the row's path, and ``folded_root`` the root that
    follows from them and the row as ``found``. ``verified`` says whether that is the recorded root.
    """
    siblings = "concat_ws('', transform(path, step -> concat(step.before, step.after)))"
    return manifest(documents, found).selectExpr(
        "doc_id", "leaf", "subroot", "root", f"sha2({siblings}, 256) AS proof_sha256", f"{folded('found_leaf')} AS folded_root"
    ).selectExpr("*", "folded_root = root AS verified")
