"""User id resolution: detect ids that collide after normalization and track ids changed by updates."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.location import Location
from rowtide.operators.skew import salted_join
from rowtide.operators.timeline import Timeline, count, least

_NORMALIZED_ID_SQL = "translate(rtrim(user_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_id"


def key_collisions(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ids that would collide in a database that ignores ASCII case and trailing spaces."""
    occurrences = changes.select("user_id", "seq").union(
        target.selectExpr("user_id", "NULL AS seq")
    )
    ids = occurrences.groupBy("user_id").agg(
        F.expr("any(seq IS NULL) AS in_target"),
        F.expr("count(DISTINCT seq) AS changes"),
    )
    ids, occurrences = (
        df.selectExpr("*", _NORMALIZED_ID_SQL) for df in (ids, occurrences)
    )
    return (
        Timeline.of(ids, ["folded_id"], ["user_id"], sample_from=occurrences)
        .over_key(spellings=count())
        .where("spellings > 1")
        .rows.select("user_id", "folded_id", "spellings", "in_target", "changes")
    )


def find_id_changes(changes: DataFrame) -> DataFrame:
    """Return the updates that change a record's id from ``old_user_id`` to a different ``new_user_id``."""
    return (
        changes.where("op = 'u'")
        .selectExpr(
            "seq",
            "before_image.user_id AS old_user_id",
            "after_image.user_id AS new_user_id",
        )
        .where("old_user_id <> new_user_id AND old_user_id <> '' AND new_user_id <> ''")
    )


def resolve_id_chains(id_changes: DataFrame, checkpoint_dir: Location) -> DataFrame:
    """Resolve each id change to its record's ``final_user_id`` and the number of ``hops`` to reach it.

    Uses pointer jumping: each pass doubles the distance covered by unresolved chains, so a chain of n changes
    takes log2(n) passes. Each pass is written to ``checkpoint_dir`` to truncate lineage and survive executor loss.
    """
    endpoints = id_changes.selectExpr(
        "*",
        "inline(array(struct(old_user_id AS id, true AS leaves), struct(new_user_id AS id, false AS leaves)))",
    )
    chains = (
        Timeline.of(endpoints, ["id"], ["seq"], drop_copies=True)
        .look_ahead(next_seq=least("if(leaves, seq, NULL)"))
        .where("NOT leaves")
        .rows.selectExpr(
            "seq",
            "old_user_id",
            "new_user_id AS final_user_id",
            "1L AS hops",
            "next_seq",
        )
    )
    resolved = []
    for iteration in itertools.count():
        chains = _written(chains, checkpoint_dir / f"pass-{iteration}")
        resolved.append(chains.where("next_seq IS NULL"))
        unresolved = chains.where("next_seq IS NOT NULL")
        unresolved_count = unresolved.count()
        if not unresolved_count:
            break
        successors = reduce(DataFrame.union, [*resolved[:-1], chains]).selectExpr(
            "seq AS next_seq", "struct(final_user_id, hops, next_seq) AS rest"
        )
        chains = salted_join(
            unresolved, successors, "next_seq", ["seq"], "inner", size=unresolved_count
        ).selectExpr(
            "seq",
            "old_user_id",
            "rest.final_user_id",
            "hops + rest.hops AS hops",
            "rest.next_seq",
        )
    return reduce(DataFrame.union, resolved).drop("next_seq")


def group_linked_ids(id_changes: DataFrame, checkpoint_dir: Location) -> DataFrame:
    """Find the connected components of the id change graph. ``group_id`` is the minimum id in a component.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows and few passes are needed, even for long chains.
    Each pass is written to ``checkpoint_dir`` to truncate lineage and survive executor loss.
    """
    edges = id_changes.selectExpr(
        "greatest(old_user_id, new_user_id) AS id",
        "least(old_user_id, new_user_id) AS other",
        "true AS moved",
    ).distinct()
    for iteration in itertools.count():
        edges = _written(edges, checkpoint_dir / f"pass-{iteration}")
        edge_count, changed = edges.selectExpr("count(*)", "any(moved)").first()
        if not changed:
            break
        edges = _run_star_contraction_pass(edges, edge_count)

    members = edges.selectExpr(
        "other AS group_id", "explode(array(id, other)) AS user_id"
    )
    components = Timeline.of(
        members, ["group_id"], ["user_id"], drop_copies=True, size=2 * edge_count
    )
    return components.over_key(group_size=count()).rows.select(
        "user_id", "group_id", "group_size"
    )


def _run_star_contraction_pass(edges: DataFrame, size: int) -> DataFrame:
    """Run one large-star and small-star pass over edges from ``id`` to a smaller ``other``.

    No edge is marked ``moved`` once every component is a star.
    """
    # Large-star: connect each id's larger neighbours to the minimum of that id and its neighbours.
    bidirectional_edges = edges.selectExpr(
        "inline(array(struct(id, other), struct(other AS id, id AS other)))"
    )
    large_star_edges = (
        Timeline.of(bidirectional_edges, ["id"], ["other"], size=2 * size)
        .over_key(lesser=least("least(id, other)"))
        .where("other > id")
        .rows.selectExpr("other AS id", "id AS other", "lesser")
    )
    # Small-star: connect each id and its smaller neighbours to the minimum among them.
    return (
        Timeline.of(large_star_edges, ["id"], ["other"], sample_from=edges, size=size)
        .over_key(root=least("lesser"))
        .rows.selectExpr(
            "if(lesser = root, id, lesser) AS id",
            "root AS other",
            "other <> root AS moved",
        )
        .groupBy("id", "other")
        .agg(F.expr("any(moved) AS moved"))
    )


def _written(df: DataFrame, location: Location) -> DataFrame:
    location.publish(df)
    return location.read(df.schema)
