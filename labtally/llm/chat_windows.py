"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Cumulative token counts give each
turn's offsets in its conversation, and a budget-sized frame slides over those offsets. A turn is
assigned to the first frame that contains its end, or to its own window if it starts before that
frame. As a result, no turn is split and each window is computed independently of the previous one.

Only built-in Spark functions are used. A short conversation is shuffled once, and all steps reuse
that partitioning. A long one is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from labtally.llm.corpus import materialize_step, sanitized_text
from labtally.llm.token_bounds import token_upper_bound
from labtally.llm.vocabulary import Vocabulary
from labtally.operators.hot_keys import HotKeys
from labtally.operators.lookups import union_all

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn overhead added to a caller-supplied token count: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5

MAX_WINDOW_TOKENS = 1024
MAX_HISTORY_TOKENS = 256

# A conversation with more turns than this is treated as a hot key and split across tasks.
_ORDINARY_TURNS = 1024

# Cumulative sums for a long conversation are computed per section (range partition) first.
# Section boundaries compare a text prefix of this length.
_BOUNDARY_CHARS = 256

# A long conversation's turns are range-joined to its windows in bins of this many token budgets.
_CELL_BUDGETS = 32

_TURN_ORDER = ("turn", "role", "text", "tokens")
_MEMBER_COLUMNS = ("conv_id", "place", "role", "text", "tokens", "begin")


def escape(text: Column) -> Column:
    """Escape every ``<|`` with a backslash, so that text cannot be mistaken for a turn marker."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")


def format_conversations(
    turns: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = MAX_HISTORY_TOKENS,
    tokens: Column | Vocabulary | None = None,
) -> DataFrame:
    """Group ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into windows, one per output row.

    Each window contains the conversation's opening system turn, if any; then up to ``history``
    tokens of turns repeated from earlier windows; then its new turns.

    ``tokens`` may be a column with the exact token count of each text. Otherwise each turn,
    including its markers, is counted at its upper bound for the given vocabulary, or for any
    byte-level vocabulary if none is given. A window therefore never exceeds its reported length,
    but may be shorter. The output columns are:

    - ``conv_id`` and ``first_turn``, the zero-based index of the window's first new turn;
    - ``text``, and its ``n_tokens``;
    - ``repeated_turns``: the number of leading turns that also appear in an earlier window;
    - ``loss_spans``: zero-based ``start`` and ``length``, in code points, of new assistant texts;
    - ``over_budget``: true only if a single turn plus the system turn exceeds the budget. The turn
      is not truncated.

    Turns are ordered by turn number, nulls last, then by role and text. Duplicate rows are separate
    turns. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped.
    A long conversation is split across tasks even if its turn numbers are equal or null.
    """
    return union_all(build_window_tables(turns, budget, history, tokens))


def build_window_tables(
    turns: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = MAX_HISTORY_TOKENS,
    tokens: Column | Vocabulary | None = None,
) -> list[DataFrame]:
    """Return :func:`format_conversations` output separately for short and any long conversations.

    The first DataFrame is partitioned by conversation, so aggregating by it needs no shuffle.
    """
    if budget < 1 or history < 0:
        raise ValueError("budget must be positive and history must not be negative")
    if isinstance(tokens, Column):
        token_count = F.greatest(tokens.cast("bigint"), F.lit(0)) + TEMPLATE_TOKENS
    else:
        token_count = token_upper_bound(
            _render_turn(sanitized_text("role"), sanitized_text()), tokens
        ).cast("bigint")
    clean_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        sanitized_text("role").alias("role"),
        sanitized_text().alias("text"),
        token_count.alias("tokens"),
    )
    hot_keys = HotKeys(clean_turns, "conv_id", _ORDINARY_TURNS)
    if not hot_keys:
        return [_short_conversation_windows(clean_turns, budget, history)]
    short_convs, long_convs = hot_keys.split(clean_turns)
    return [
        _short_conversation_windows(short_convs, budget, history),
        _long_conversation_windows(long_convs, budget, history),
    ]


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text and add its unescaped contents as columns.

    ``new_turns`` lists the ``role`` and ``text`` of the turns that appear in no earlier window, and
    ``loss_texts`` lists the texts covered by the loss mask.
    """

    def parse_turn(rendered_turn: Column) -> Column:
        header = F.substring_index(rendered_turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape(F.substr(rendered_turn, F.length(header) + 2)).alias("text"),
        )

    rendered_turns = F.split("text", rf"\Q{TURN_END}\E")
    new_turns = F.filter(
        rendered_turns, lambda turn, i: (i >= F.col("repeated_turns")) & (turn != "")
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {"new_turns": F.transform(new_turns, parse_turn), "loss_texts": loss_texts}
    )


def assign_sections(turns: DataFrame) -> DataFrame:
    """Range-partition the turns in turn order and add the partition id as ``section``."""
    text_prefix = F.left("text", F.lit(_BOUNDARY_CHARS))
    # When the prefix is the whole text, duplicate rows can safely be spread across sections.
    tiebreaker = F.when(
        F.length("text") < _BOUNDARY_CHARS, F.struct("tokens", "origin")
    )
    partitioned = turns.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        "conv_id", "turn", "role", text_prefix, tiebreaker
    )
    return materialize_step(
        partitioned.drop("origin").withColumn("section", F.spark_partition_id()),
        "ranged",
    )[0]


def _short_conversation_windows(
    turns: DataFrame, budget: int, history: int
) -> DataFrame:
    """Build windows for conversations that fit in one task. Both join sides reuse one shuffle."""
    turn_order = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    full_frame = turn_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    system_columns = _system_turn_columns(
        F.first(_opening_turn()).over(full_frame), F.count("*").over(full_frame)
    )
    offset_columns = {
        "turns_before": F.lit(0).cast("bigint"),
        "tokens_before": F.lit(0),
    }
    indexed_turns = _placed(
        turns.repartition("conv_id").withColumns(system_columns | offset_columns),
        turn_order,
    )
    joined_turns = indexed_turns.select(*_MEMBER_COLUMNS).join(
        _window_spans(indexed_turns, budget, history).hint("merge"), "conv_id"
    )
    return _render_windows(joined_turns, ["conv_id"], budget)


def _long_conversation_windows(
    turns: DataFrame, budget: int, history: int
) -> DataFrame:
    """Build windows for conversations of any length, partitioning the work by section or bin."""
    turns = assign_sections(turns)
    section_keys = ["conv_id", "section"]
    turn_order = Window.partitionBy(*section_keys).orderBy(*_TURN_ORDER)
    indexed_turns, _ = materialize_step(
        _placed(turns.join(_section_offsets(turns), section_keys), turn_order), "turns"
    )
    # A window is binned by its last turn, so turns near the end of a bin are replicated to the next.
    bin_size = _CELL_BUDGETS * budget
    bins = F.sequence(
        _int_div("begin", bin_size), _int_div(F.col("begin") + budget, bin_size)
    )
    binned_turns = indexed_turns.select(*_MEMBER_COLUMNS, F.explode(bins).alias("cell"))
    spans = _window_spans(indexed_turns, budget, history).withColumn(
        "cell", _int_div("latest", bin_size)
    )
    join_keys = ["conv_id", "cell"]
    return _render_windows(binned_turns.join(spans, join_keys), join_keys, budget).drop(
        "cell"
    )


def _section_offsets(turns: DataFrame) -> DataFrame:
    """Return the turn and token counts before each section, and its conversation's system turn."""
    section_order = Window.partitionBy("conv_id").orderBy("section")
    num_turns = F.sum("turns").over(Window.partitionBy("conv_id"))
    offset_columns = {
        f"{name}_before": F.sum(name).over(section_order) - F.col(name)
        for name in ("turns", "tokens")
    }
    return (
        turns.groupBy("conv_id", "section")
        .agg(
            F.count("*").alias("turns"),
            F.sum("tokens").alias("tokens"),
            F.min(_opening_turn()).alias("opening"),
        )
        .withColumns(
            offset_columns
            | _system_turn_columns(F.first("opening").over(section_order), num_turns)
        )
        .drop("turns", "tokens", "opening")
    )


def _opening_turn() -> Column:
    """Return the fields needed from an opening turn. The text is null unless it is a system turn."""
    system_text = F.when(F.col("role") == "system", F.col("text")).alias("text")
    return F.struct("turn", "role", system_text, "tokens")


def _system_turn_columns(opening_turn: Column, num_turns: Column) -> dict[str, Column]:
    """Return the columns for a conversation's opening system turn, unless it is the only turn."""
    has_system = (opening_turn["role"] == "system") & (num_turns > 1)
    return {
        "system_text": F.when(has_system, opening_turn["text"]),
        "system_tokens": F.when(has_system, opening_turn["tokens"]).otherwise(0),
    }


def _placed(turns: DataFrame, turn_order: WindowSpec) -> DataFrame:
    """Add each turn's index (``place``) and its ``begin`` and ``end`` token offsets.

    The turn stored in the ``system_*`` columns is dropped, and the offsets exclude its tokens.
    """
    running_frame = turn_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_offset = (
        F.col("tokens_before")
        + F.sum("tokens").over(running_frame)
        - F.col("system_tokens")
    )
    turn_index = F.col("turns_before") + F.row_number().over(running_frame) - 1
    return (
        turns.withColumns({"place": turn_index, "end": end_offset})
        .withColumn("begin", F.col("end") - F.col("tokens"))
        .filter(F.col("begin") >= 0)
    )


def _window_spans(indexed_turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Return one row per window, with ``earliest`` and ``latest`` bounding its turns' ``begin``."""
    capacity = F.greatest(budget - F.col("system_tokens"), F.lit(1))
    overlap = F.least(F.lit(history), _int_div(capacity, 2))
    stride = capacity - overlap
    frame = _int_div(F.greatest(F.col("end") - capacity, F.lit(0)) + stride - 1, stride)
    starts_before_frame = F.col("begin") < frame * stride
    history_start = F.greatest(
        F.max(F.col("end") - capacity), F.min(F.col("begin") - overlap), F.lit(0)
    )
    return indexed_turns.groupBy(
        "conv_id", frame.alias("frame"), starts_before_frame.alias("sticks_out")
    ).agg(
        F.min("place").alias("first_turn"),
        F.least(history_start, F.min("begin")).alias("earliest"),
        F.max("begin").alias("latest"),
        F.any_value("system_text").alias("system_text"),
        F.any_value("system_tokens").alias("system_tokens"),
    )


def _render_windows(
    joined_turns: DataFrame, join_keys: list[str], budget: int
) -> DataFrame:
    """Render each window's text and loss spans from turns joined to windows on ``join_keys``."""
    system_prompt = F.coalesce(
        _render_turn(F.lit("system"), F.col("system_text")), F.lit("")
    )
    rendered_turn = _render_turn(F.col("role"), F.col("text"))
    body_length = F.length(escape(F.col("text")))
    running_frame = Window.partitionBy(*join_keys, "first_turn").orderBy("place")
    body_start = (
        F.length(system_prompt)
        + F.sum(F.length(rendered_turn)).over(running_frame)
        - len(TURN_END)
        - body_length
    )
    is_history = F.col("place") < F.col("first_turn")
    span = F.struct(body_start.cast("int").alias("start"), body_length.alias("length"))
    rendered_turns = F.sort_array(
        F.collect_list(F.struct("place", rendered_turn.alias("block")))
    )["block"]
    repeats_system = F.col("system_text").isNotNull() & (F.col("first_turn") > 1)
    return (
        joined_turns.filter(F.col("begin").between(F.col("earliest"), F.col("latest")))
        .withColumn("span", F.when((F.col("role") == "assistant") & ~is_history, span))
        .groupBy(*join_keys, "first_turn")
        .agg(
            F.concat(
                F.any_value(system_prompt), F.array_join(rendered_turns, "")
            ).alias("text"),
            (F.any_value("system_tokens") + F.sum("tokens")).alias("n_tokens"),
            (F.max(repeats_system.cast("int")) + F.count_if(is_history)).alias(
                "repeated_turns"
            ),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
        .withColumn("over_budget", F.col("n_tokens") > budget)
    )


def _render_turn(role: Column, text: Column) -> Column:
    """Apply the chat template to a turn. URL-encoding keeps markers and newlines out of the role."""
    header = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    return F.concat(header, escape(text), F.lit(TURN_END))


def _int_div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
