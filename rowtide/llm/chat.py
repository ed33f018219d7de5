"""Format conversations as training text with a loss mask, using only built-in Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are merged into one message,
with ``<|im_sep|>`` between their texts. Inside a text, ``<|`` is escaped as ``<\\|``, and sequences that already look
escaped get one more backslash. This prevents marker injection and lets :func:`parse_turns` recover the exact input turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.frames import as_text, materialize, materialize_lookup
from rowtide.operators.timeline import Timeline, total

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_TURN_BYTES = (
    f"bigint(octet_length(text)) + octet_length(role) + {len(START + END) + 1}"
)


def format_conversations(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    trained_role: str = "assistant",
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per conversation part: ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``.

    Each span is the ``start`` and exclusive ``end``, in code points, of one ``trained_role`` text. To keep tasks from
    collecting unbounded groups, a conversation starts a new ``part`` after every ``part_bytes`` of turns and markers.
    Parts are numbered from 0, split at turn boundaries and do not depend on how the turns are numbered.

    Every input row is a turn, including duplicates, and texts are never truncated. Turns are ordered by number (nulls
    first), then by role and text. A null role or text is treated as empty, and rows with a null id form one
    conversation. Empty input produces empty output, and other columns are ignored.
    """
    if part_bytes < 1:
        raise ValueError("a part must have room for at least one byte")
    normalized_turns = turns.select(
        F.col(id_column).alias("conv_id"),
        F.col(turn_column).cast("long").alias("number"),
        F.nvl(as_text(role_column), F.lit("")).alias("role"),
        F.nvl(as_text(text_column), F.lit("")).alias("text"),
    )
    messages = (
        _assign_parts(normalized_turns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("starts", _message_starts(F.col("turns")))
        .select(
            "conv_id",
            "part",
            _merge_turns(F.col("turns"), F.col("starts")).alias("messages"),
        )
    )
    pieces = messages.select(
        "conv_id", "part", _pieces(F.col("messages"), trained_role).alias("pieces")
    )
    spans = F.zip_with(
        "pieces",
        _prefix_sums(F.transform("pieces", lambda piece: F.length(piece["text"]))),
        lambda piece, end: F.when(
            piece["is_trained"],
            F.struct((end - F.length(piece["text"])).alias("start"), end.alias("end")),
        ),
    )
    formatted = F.array_join("pieces.text", "")
    return pieces.select(
        "conv_id",
        "part",
        formatted.alias("formatted"),
        F.array_compact(spans).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        role = F.url_decode(F.replace(message[0], F.lit(START)))
        texts = F.split(message[1], rf"\Q{SEPARATOR}\E")
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, rf"\Q{END}\E"), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, "\n", 2)),
            parse_message,
        )
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add each conversation's parsed ``turns`` and the ``trained`` texts covered by its loss spans."""

    def extract_span(span: Column, utf32: Column) -> Column:
        # UTF-32 is fixed-width, so slicing needs no scan. Include the preceding character to preserve a leading BOM.
        span_bytes = F.substring(
            utf32, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # Wrap the text in a one-element array so it is encoded once rather than once per span.
    encoded = F.array(F.encode("formatted", "UTF-32"))
    trained = F.transform(
        encoded,
        lambda utf32: F.transform("loss_spans", lambda span: extract_span(span, utf32)),
    )[0]
    return conversations.withColumns(
        {"turns": parse_turns("formatted"), "trained": trained}
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign a ``part`` to each turn. Only oversized conversations are sorted, the largest in multiple slices."""
    sizes = turns.groupBy(F.xxhash64("conv_id").alias("hash")).agg(
        F.sum(F.expr(_TURN_BYTES)).alias("bytes")
    )
    oversized = materialize_lookup(
        sizes.where(F.col("bytes") > part_bytes).select("hash")
    )
    if oversized.isEmpty():
        return turns.selectExpr("*", "0L AS part")
    is_oversized = F.xxhash64("conv_id") == F.col("hash")
    # Materialize a unique id as a tiebreaker, so that even a large run of duplicate rows can be split across slices.
    oversized_turns = materialize(
        turns.join(oversized, is_oversized, "left_semi").withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    with_offsets = Timeline.of(
        oversized_turns, ["conv_id"], ["number", "role", "text", "copy"]
    ).look_back(before=total(_TURN_BYTES))
    single_part_turns = turns.join(oversized, is_oversized, "left_anti").selectExpr(
        "*", "0L AS part"
    )
    return single_part_turns.union(
        with_offsets.rows.selectExpr(*turns.columns, f"before div {part_bytes} AS part")
    )


def _message_starts(turns: Column) -> Column:
    """Return the zero-based indices of turns whose role differs from the previous turn's."""
    role_changes = F.transform(
        turns,
        lambda turn, i: F.when(
            ~turn["role"].eqNullSafe(F.get(turns, i - 1)["role"]), i
        ),
    )
    return F.array_compact(role_changes)


def _merge_turns(turns: Column, starts: Column) -> Column:
    """Merge consecutive turns with the same role into messages, each with a ``role`` and an array of ``texts``."""

    def build_message(start: Column, i: Column) -> Column:
        message_turns = F.slice(
            turns, start + 1, F.nvl(F.get(starts, i + 1), F.size(turns)) - start
        )
        return F.struct(
            F.get(turns, start)["role"].alias("role"),
            message_turns["text"].alias("texts"),
        )

    return F.transform(starts, build_message)


def _pieces(messages: Column, trained_role: str) -> Column:
    """Flatten messages into an ordered array of markers and escaped texts, each with an ``is_trained`` flag."""

    def build_piece(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))

    def message_to_pieces(message: Column) -> Column:
        header = F.concat(F.lit(START), F.url_encode(message["role"]), F.lit("\n"))
        marked_texts = F.transform(
            message["texts"],
            lambda text, i: F.array(
                build_piece(F.when(i == 0, header).otherwise(SEPARATOR)),
                build_piece(escape(text), message["role"] == trained_role),
            ),
        )
        return F.array_append(F.flatten(marked_texts), build_piece(F.lit(END)))

    return F.flatten(F.transform(messages, message_to_pieces))


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in a logarithmic number of passes. Appending them one by one would take quadratic time."""
    strides = F.transform(
        F.sequence(F.lit(0), F.floor(F.log2(F.size(numbers)))),
        lambda n: F.pow(2, n).cast("int"),
    )
    return F.aggregate(
        strides,
        numbers,
        lambda acc, stride: F.transform(
            acc, lambda x, i: x + F.nvl(F.get(acc, i - stride), F.lit(0))
        ),
    )
