"""Connected components of a large graph of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.sources.scratch import Rounds


def _attach(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest node that it knows.

    ``edges`` holds (node, other). The minimum is a partial aggregate and the join
    back is a plain equi-join, so a node with very many neighbours can be split.
    """
    least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = edges.join(least, "node")
    if larger_only:
        return joined.where("other > node").selectExpr("other AS a", "least AS b")
    return joined.where("other != least").selectExpr("other AS a", "least AS b").unionByName(
        least.where("node != least").selectExpr("node AS a", "least AS b")
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long), component being its smallest node.

    Alternates two steps until nothing changes: every node first links its larger
    neighbours, then its smaller ones, to the smallest node around it. Each round is
    written to the shared folder, so a lost executor never replays the earlier ones,
    and only a row count and a checksum reach the driver. Null ends and self-links
    are left out; no edges give no rows.
    """
    now = edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    seen, rounds = None, Rounds("links")
    while True:
        both = now.selectExpr("a AS node", "b AS other").unionByName(now.selectExpr("b AS node", "a AS other"))
        spread = _attach(both, larger_only=True).distinct()
        down = spread.selectExpr("a AS node", "b AS other")
        now = rounds.store(_attach(down, larger_only=False).distinct())
        mark = now.selectExpr("count(*) AS n", "coalesce(sum(xxhash64(a, b) % 1000000007), 0) AS h").first()
        if seen == tuple(mark):
            return now.selectExpr("a AS node", "b AS component").unionByName(
                now.selectExpr("b AS node", "b AS component").distinct()
            )
        seen = tuple(mark)
