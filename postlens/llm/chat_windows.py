"""Split conversations into training windows that fit a token budget, using only built-in Spark functions.

Each turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. If a role or text
contains one of these three markers, even an already escaped one, a backslash is inserted after its ``<``.
Nothing else changes, so escaping is reversible and message content cannot be parsed as a turn.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.arrays import last
from postlens.functions.binding import let, with_column_once
from postlens.llm.documents import row_id, text_or_empty
from postlens.llm.steps import get_partition_count, checkpoint_step
from postlens.operators.ordering import number_rows

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
_MARKER_SUFFIX = r"\\*(?:/?turn|text)>"
_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
# Block membership types: system turn copy, history copy, owned turn, or lookahead copy for the block's last window.
_SYSTEM_COPY, _HISTORY_COPY, _OWN, _LATER_COPY = range(4)


@dataclass(frozen=True)
class TokenBudget:
    """Token limit per window, and the maximum overlap with the previous window in turns and tokens.

    ``marker_tokens`` is the marker overhead per turn: 10 as plain text, or 3 if each marker is a special token.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    marker_tokens: int = 10

    @property
    def most_turns(self) -> int:
        """Upper bound on the number of new turns in a window."""
        return max(self.tokens // self.marker_tokens, 1)


def estimate_tokens(text: Column) -> Column:
    """Estimate tokens conservatively without a vocabulary: one per two letters, and one per byte otherwise.

    A space before a visible ASCII character is not counted. For a strict upper bound on any byte-level
    tokenizer, use ``octet_length`` instead.
    """
    match_count = F.regexp_count(text, F.lit(r"(?s)\x20?(?:[A-Za-z][a-z]?|[!-~])|."))
    return match_count + F.octet_length(text) - F.length(text)


def escape(text: Column) -> Column:
    """Escape any turn markers in the text."""
    return F.regexp_replace(text, f"<(?={_MARKER_SUFFIX})", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, rf"<\\(?={_MARKER_SUFFIX})", "<")


def format_windows(
    conversations_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    block_size: int = 1024,
) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into formatted windows of whole turns.

    Windows are filled greedily up to the budget using prefix sums of token counts. Each starts with the
    conversation's opening system turn, if any, followed by as much recent history as the budget allows.
    A turn too large to fit on its own is not truncated; its window is flagged instead.

    Returns ``conv_id``, ``first_turn`` (number of turns covered by earlier windows), ``n_repeated`` (number
    of leading turns repeated from them), ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans``.
    The spans (start and exclusive end, in code points) cover only non-repeated assistant messages,
    so each message is a training target exactly once.

    Conversations longer than ``block_size`` turns are split into blocks of that size and distributed
    across tasks. The block size does not affect the output.

    A null text or role is treated as empty, and rows with a null ``conv_id`` form one conversation. Turns
    are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept as separate turns.
    Other columns are ignored, and empty input produces no rows.
    """
    if budget.history_turns < 0 or min(budget.marker_tokens, block_size) < 1:
        raise ValueError(
            "History cannot be negative, and a turn's markers and a block cannot be empty"
        )
    turns_df = conversations_df.select(
        F.struct("conv_id").alias("chat"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )

    def build_blocks(assigned_df: DataFrame) -> DataFrame:
        return with_column_once(
            _with_prefix_sums(assigned_df, budget, count_tokens),
            "reaches",
            _candidate_windows(budget),
        )

    def build_block_per_chat(df: DataFrame) -> DataFrame:
        assigned_df = df.withColumns(
            {"block": F.lit(0).cast("bigint"), "standing": F.lit(_OWN)}
        )
        return build_blocks(assigned_df).withColumn("entry", F.col("pinned"))

    long_chats_df = checkpoint_step(
        turns_df.groupBy("chat").count().where(F.col("count") > block_size)
    )
    (max_turn_count,) = long_chats_df.agg(F.max("count")).first()
    if max_turn_count is None:
        blocks_df = build_block_per_chat(turns_df)
    else:
        split_df = checkpoint_step(
            build_blocks(
                _assign_blocks(turns_df.join(long_chats_df, "chat"), budget, block_size)
            )
        )
        chained_df = _with_entry_offsets(
            split_df, budget, get_partition_count(max_turn_count, block_size)
        )
        blocks_df = build_block_per_chat(
            turns_df.join(long_chats_df, "chat", "left_anti")
        ).unionByName(chained_df)
    windows = F.transform(
        _select_window_starts(), lambda pos: _build_window(pos, budget, block_size)
    )
    return blocks_df.select("chat.conv_id", F.inline_outer(windows)).where(
        F.isnotnull("text")
    )


def parse_turns(window_text: Column) -> Column:
    """Parse a formatted window into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(OPEN) + 1)), BODY)
        return let(
            parts,
            lambda pair: F.struct(
                unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    return F.transform(F.array_remove(F.split(window_text, CLOSE), ""), parse_turn)


def extract_targets(window_text: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(window_text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _assign_blocks(
    turns_df: DataFrame, budget: TokenBudget, block_size: int
) -> DataFrame:
    """Assign each turn a ``block`` and membership type (``standing``), replicating it to blocks that may need it."""
    pos = F.col("number") - 1
    is_system = (pos == 0) & (F.col("role") == "system")

    def block_at(offset: int | Column) -> Column:
        return F.floor(
            F.greatest(F.least(pos + offset, F.col("count") - 1), F.lit(0)) / block_size
        )

    def build_assignment(block: Column) -> Column:
        copy_type = F.when(is_system, _SYSTEM_COPY).otherwise(_HISTORY_COPY)
        membership = (
            F.when(block < block_at(0), _LATER_COPY)
            .when(block == block_at(0), _OWN)
            .otherwise(copy_type)
        )
        return F.struct(block.alias("block"), membership.alias("standing"))

    last_block = block_at(
        F.when(is_system, F.col("count")).otherwise(budget.history_turns)
    )
    assignments = F.transform(
        F.sequence(block_at(-budget.most_turns), last_block), build_assignment
    )
    numbered_df = number_rows(
        checkpoint_step(turns_df.select("*", row_id())),
        ["chat"],
        [*_SORT_COLUMNS, "row"],
        "number",
    )
    return numbered_df.select("chat", *_SORT_COLUMNS, F.inline(assignments))


def _with_prefix_sums(
    turns_df: DataFrame, budget: TokenBudget, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate to one row per block, with rendered ``turns`` and exclusive prefix sums ``tokens`` and ``chars``.

    ``pinned`` is 1 if the first turn is the system turn. ``copied`` counts the turns before the first owned turn.
    """
    role, content = F.col("role"), F.col("said")
    rendered = F.concat(F.lit(OPEN), escape(role), F.lit(BODY), content, F.lit(CLOSE))
    token_count = (
        budget.marker_tokens + count_tokens(escape(role)) + count_tokens(content)
    )
    window_spec = Window.partitionBy("chat", "block").orderBy(
        "standing", *_SORT_COLUMNS
    )
    cumulative_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    turn = F.struct(
        F.sum(F.length(rendered)).over(cumulative_spec).alias("chars"),
        F.sum(token_count).over(cumulative_spec).alias("tokens"),
        "standing",
        "role",
        F.length(content).alias("said_chars"),
        rendered.alias("rendered"),
    )
    cumulative_df = turns_df.withColumn("said", escape(F.col("text"))).select(
        "chat", "block", turn.alias("summed")
    )
    blocks_df = cumulative_df.groupBy("chat", "block").agg(
        F.sort_array(F.collect_list("summed")).alias("turns")
    )
    first_turn = F.col("turns")[0]
    is_chat_start = (F.col("block") == 0) | (first_turn["standing"] == _SYSTEM_COPY)
    is_pinned = is_chat_start & (first_turn["role"] == "system") & (F.size("turns") > 1)
    block_stats = F.struct(
        F.array_prepend("turns.tokens", 0).alias("tokens"),
        F.array_prepend("turns.chars", 0).alias("chars"),
        is_pinned.cast("int").alias("pinned"),
        (F.array_position("turns.standing", _OWN) - 1).cast("int").alias("copied"),
    )
    return blocks_df.select("*", F.inline(F.array(block_stats)))


def _candidate_windows(budget: TokenBudget) -> Column:
    """Compute the ``history`` start and ``stop`` indices of the window that would begin at each owned turn."""
    prefix_sums = F.col("tokens")
    pinned = F.col("pinned")
    capacity = budget.tokens - prefix_sums[pinned]

    def compute_bounds(first_new: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_fits = (
                prefix_sums[first_new] - prefix_sums[start] <= budget.history_tokens
            )
            return history_fits & (
                prefix_sums[first_new + 1] - prefix_sums[start] <= capacity
            )

        def extend_window(history_start: Column) -> Column:
            fitting_ends = F.filter(
                F.slice(prefix_sums, first_new + 3, budget.most_turns),
                lambda end: end - prefix_sums[history_start] <= capacity,
            )
            return F.struct(
                history_start.alias("history"),
                (first_new + 1 + F.size(fitting_ends)).alias("stop"),
            )

        starts = F.sequence(
            F.least(F.greatest(pinned, first_new - budget.history_turns), first_new),
            first_new,
        )
        return let(
            F.coalesce(F.array_min(F.filter(starts, fits_budget)), first_new),
            extend_window,
        )

    owned = F.filter("turns.standing", lambda membership: membership == _OWN)
    return F.transform(owned, lambda _, pos: compute_bounds(F.col("copied") + pos))


def _next_window_start(pos: Column) -> Column:
    """Return the start of the window after the one at ``pos``. Both are relative to the block's first owned turn."""
    return F.col("reaches")[pos]["stop"] - F.col("copied")


def _turn_positions() -> Column:
    return F.sequence(F.lit(0), F.size("reaches") - 1)


def _with_entry_offsets(
    blocks_df: DataFrame, budget: TokenBudget, max_blocks: int
) -> DataFrame:
    """Add ``entry``, the start offset of each block's first window, which depends on all preceding blocks.

    A block has few possible entry offsets, so it builds a transition table mapping each to the next block's entry.
    A parallel prefix scan (self-joins at strides 1, 2, 4, ...) composes the tables, so no task needs them all.
    """

    def compute_exit_offset(entry: Column) -> Column:
        start = F.when(F.col("block") == 0, F.col("pinned")).otherwise(entry)
        next_start = F.aggregate(
            _turn_positions(),
            start,
            lambda acc, pos: F.when(acc == pos, _next_window_start(pos)).otherwise(acc),
        )
        return next_start - F.size("reaches")

    def shift_blocks(transitions_df: DataFrame, stride: int) -> DataFrame:
        return transitions_df.select(
            "chat",
            (F.col("block") + stride).alias("block"),
            F.col("exits").alias("entries"),
        )

    join_keys = ["chat", "block"]
    entry_offsets = F.sequence(F.lit(0), F.lit(budget.most_turns - 1))
    transitions_df = checkpoint_step(
        blocks_df.select(
            *join_keys, F.transform(entry_offsets, compute_exit_offset).alias("exits")
        )
    )
    for level in range((max_blocks - 2).bit_length()):
        composed = F.coalesce(
            F.transform("entries", lambda entry: F.col("exits")[entry]), "exits"
        )
        transitions_df = checkpoint_step(
            transitions_df.join(
                shift_blocks(transitions_df, 2**level), join_keys, "left"
            ).select(*join_keys, composed.alias("exits"))
        )
    entry = F.coalesce(F.get("entries", 0), "pinned").alias("entry")
    return blocks_df.join(shift_blocks(transitions_df, 1), join_keys, "left").select(
        *blocks_df.columns, entry
    )


def _select_window_starts() -> Column:
    """Return a block's window start offsets: first its ``entry``, then wherever the previous window ends."""

    def append_if_start(starts: Column, pos: Column) -> Column:
        is_start = pos == F.coalesce(_next_window_start(last(starts)), "entry")
        return F.when(is_start, F.array_append(starts, pos)).otherwise(starts)

    return F.aggregate(_turn_positions(), F.array().cast("array<int>"), append_if_start)


def _build_window(pos: Column, budget: TokenBudget, block_size: int) -> Column:
    turns, chars, tokens, pinned = map(F.col, ("turns", "chars", "tokens", "pinned"))
    first_new, history_start, stop = F.col("copied") + pos, *(
        F.col("reaches")[pos][field] for field in ("history", "stop")
    )
    window_turns = F.concat(
        F.slice(turns, 1, pinned),
        F.slice(turns, history_start + 1, stop - history_start),
    )
    targets = F.filter(
        F.slice(turns, first_new + 1, stop - first_new),
        lambda turn: turn["role"] == "assistant",
    )

    def build_loss_span(turn: Column) -> Column:
        end = chars[pinned] + turn["chars"] - chars[history_start] - len(CLOSE)
        return F.struct(
            (end - turn["said_chars"]).cast("int").alias("start"),
            end.cast("int").alias("end"),
        )

    turn_offset = F.col("block") * block_size + pos
    is_continuation = turn_offset > pinned
    token_count = tokens[pinned] + tokens[stop] - tokens[history_start]
    return F.struct(
        F.when(is_continuation, turn_offset).otherwise(0).alias("first_turn"),
        F.when(is_continuation, pinned + first_new - history_start)
        .otherwise(0)
        .alias("n_repeated"),
        token_count.alias("n_tokens"),
        (token_count > budget.tokens).alias("over_budget"),
        F.array_join(window_turns["rendered"], "").alias("text"),
        F.transform(targets, build_loss_span).alias("loss_spans"),
    )
