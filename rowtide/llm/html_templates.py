"""Infer each host's template from token equivalence classes (Arasu and Garcia-Molina, 2003).

A token's *occurrence vector* holds its count on each of the host's pages. Tokens emitted by the same template fragment
have equal vectors and form an equivalence class. The vectors are never materialized: they are compared through sums
over the pages, which Spark computes with partial aggregation regardless of how many pages a host has.

A class is *valid* on a page if its tokens always appear in the same order and each occurrence falls within a single
gap between the tokens of the enclosing class. Valid classes nest to form the page's template; the gaps are its *slots*.

A page's *layout* is the set of its elements' roles. A host can have any number of classes, but a page only needs the
tokens for its own roles, so templates are keyed by layout and their size does not grow with the host.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowtide.llm import ragged
from rowtide.llm.frames import materialize, materialize_lookup
from rowtide.llm.html_pages import Page, parse_page

# Template text must appear on at least this fraction of the pages with its element. This excludes duplicated articles.
_MIN_ROLE_SHARE = 0.8
_TOKEN_FIELDS = ("token", "count", "role", "holder", "prose")
_OUTLINE_SCHEMA = "host long, page long, layout long, " + ", ".join(
    f"{name} array<long>" for name in _TOKEN_FIELDS
)


def infer_templates(pages: DataFrame, min_pages: int) -> DataFrame:
    """Infer templates from the ``html`` of ``pages``, returning one row per ``host``, ``layout`` and template token.

    ``class`` identifies the token's occurrence vector. ``support`` is the number of the host's distinct pages that
    contain the token, and is at least ``min_pages``. For an opening tag, ``slot_prose`` is the average length of the
    page-specific text in that element.
    """
    outlines_df = materialize(
        pages.select("host", "html")
        .mapInArrow(_build_outlines, _OUTLINE_SCHEMA)
        .distinct()
    )
    tokens_df = materialize(
        outlines_df.select("host", "page", F.inline(F.arrays_zip(*_TOKEN_FIELDS)))
        .groupBy("host", "token", "role", "holder")
        .agg(
            F.count("*").alias("support"),
            F.sum("count").alias("total"),
            F.sum(F.hash("page", "count")).alias("vector_hash"),
            F.max("prose").alias("prose"),
        )
        .withColumn(
            "class",
            F.when(
                F.col("support") >= min_pages,
                F.xxhash64("support", "total", "vector_hash"),
            ),
        )
        .drop("vector_hash")
    )
    # Count each distinct text once, so repeated template text has little effect on its element's average.
    container_prose_df = tokens_df.groupBy("host", F.col("holder").alias("token")).agg(
        F.sum("prose").alias("held_prose")
    )
    frequent_tokens_df = tokens_df.where("class IS NOT NULL")
    role_support_df = frequent_tokens_df.where("token = role").select(
        "host", "role", F.col("support").alias("role_support")
    )
    class_window = Window.partitionBy("host", "class")
    template_tokens_df = (
        frequent_tokens_df.join(materialize_lookup(role_support_df), ["host", "role"])
        .withColumn(
            "is_fixed", F.col("support") >= _MIN_ROLE_SHARE * F.col("role_support")
        )
        .withColumn("all_fixed", F.bool_and("is_fixed").over(class_window))
        .withColumn(
            "has_tag", F.bool_or(F.col("token") == F.col("role")).over(class_window)
        )
        .where("all_fixed AND has_tag")
        .join(container_prose_df, ["host", "token"], "left")
        .selectExpr(
            "host",
            "role",
            "token",
            "class",
            "support",
            "nvl(held_prose / total, 0) AS slot_prose",
        )
    )
    layout_roles_df = outlines_df.select(
        "host", "layout", F.explode(F.array_distinct("role")).alias("role")
    ).distinct()
    return layout_roles_df.join(
        materialize_lookup(template_tokens_df), ["host", "role"]
    ).drop("role")


def hash_layout(page: Page) -> int:
    """Hash the set of element roles on a page."""
    return (
        xxh3_64_intdigest(
            np.array(
                sorted({element.role for element in page.elements}), np.int64
            ).tobytes()
        )
        >> 1
    )


class Template:
    """Task-local template for one host and layout, built from the rows returned by :func:`infer_templates`."""

    def __init__(self, rows: Iterable[Mapping[str, float]] = ()):
        self._class_of = {}
        self._support = {}
        self.slot_prose = {}
        for row in rows:
            self._class_of[row["token"]] = row["class"]
            self._support[row["class"]] = row["support"]
            self.slot_prose[row["token"]] = row["slot_prose"]

    def tokens_on(self, tokens: Sequence[int]) -> set[int]:
        """Return the page's tokens that belong to valid classes. All other tokens are slot content."""
        classified_tokens = [
            (self._class_of[token], token)
            for token in tokens
            if token in self._class_of
        ]
        sequences = defaultdict(list)
        for class_id, token in classified_tokens:
            sequences[class_id].append(token)
        token_orders = {
            class_id: list(dict.fromkeys(sequence))
            for class_id, sequence in sequences.items()
        }
        valid_classes = {
            class_id: order
            for class_id, order in token_orders.items()
            if sequences[class_id] == order * sequences[class_id].count(order[0])
        }
        while conflict := _find_nesting_conflict(classified_tokens, valid_classes):
            del valid_classes[
                min(
                    conflict,
                    key=lambda class_id: (
                        self._support[class_id],
                        len(valid_classes[class_id]),
                    ),
                )
            ]
        return {token for order in valid_classes.values() for token in order}


def _find_nesting_conflict(
    classified_tokens: list[tuple[int, int]], token_orders: Mapping[int, list[int]]
) -> tuple[int, int] | None:
    """Return two improperly nested classes, where the outer one continues while the inner is still open, or None."""
    open_classes = []
    for class_id, token in classified_tokens:
        if order := token_orders.get(class_id):
            if token == order[0]:
                open_classes.append(class_id)
            elif open_classes[-1] != class_id:
                return open_classes[-1], class_id
            if token == order[-1]:
                open_classes.pop()
    return None


def _build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one row per page, with an array column for each token field. Duplicate pages produce identical rows."""
    for batch in batches:
        for chunk in ragged.iter_chunks(
            ragged.text_offsets(batch["html"]), ragged.CHUNK_BYTES
        ):
            page_hashes, layout_hashes, token_rows, offsets = [], [], [], [0]
            for markup in batch["html"][chunk].to_pylist():
                page = parse_page(markup)
                page_hashes.append(xxh3_64_intdigest(markup) >> 1)
                layout_hashes.append(hash_layout(page))
                token_rows += _distinct_tokens(page)
                offsets.append(len(token_rows))
            token_columns = [
                ragged.to_lists(values, np.array(offsets))
                for values in np.array(token_rows, np.int64).T
            ]
            columns = [
                batch["host"][chunk],
                pa.array(page_hashes, pa.int64()),
                pa.array(layout_hashes, pa.int64()),
                *token_columns,
            ]
            yield pa.record_batch(columns, ["host", "page", "layout", *_TOKEN_FIELDS])


def _distinct_tokens(page: Page) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield each distinct token with its count and element role, plus the container role and prose length for text."""
    blocks_by_token = {block.token: block for block in page.blocks}
    for token, count in Counter(page.tokens).items():
        if block := blocks_by_token.get(token):
            yield token, count, block.element.role, block.element.holder.role, block.prose
        else:
            yield token, count, max(token, ~token), 0, 0
