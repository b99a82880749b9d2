"""Split conversations into training windows under a token budget, using only native expressions.

Each turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. Text is escaped by inserting a
backslash between any `<` and `|` separated by zero or more backslashes, and roles are
URL-encoded. This prevents special-token injection and is fully reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    first,
    greatest,
    instr,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from starsift.llm.batches import text_or_empty
from starsift.llm.frames import with_prefix_sums
from starsift.operators.joins import LookupTable

MAX_WINDOW_TOKENS = 1024
MAX_HISTORY_TOKENS = 256
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two special tokens, the role and two newlines.
MARKUP_TOKENS = 5
TURNS_PER_TASK = 20_000

_APPROX_TOKEN_PATTERN = r"\p{IsLatin}{1,5}|\p{N}{1,3}|\n|\S"


def estimate_tokens(text: Column) -> Column:
    """Estimate the number of tokens a subword tokenizer would produce."""
    return regexp_count(text, lit(_APPROX_TOKEN_PATTERN))


def escape(text: Column) -> Column:
    """Escape special tokens in the text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape` to restore the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Add each turn's index (`number`), token offset (`before`) and leading `system` turn.

    Both code paths return the same rows. The window path lets all downstream steps reuse one
    shuffle. The fallback distributes each conversation across tasks, and is used when any
    conversation is too long for a single task.
    """
    order = [isnull("turn"), "turn", "role", "text"]
    system = when(col("role") == "system", struct("role", "text", "tokens"))
    if turns.groupBy("conv_id").count().filter(col("count") > TURNS_PER_TASK).isEmpty():
        running_window = (
            Window.partitionBy("conv_id")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return turns.withColumns(
            {
                "number": count("*").over(running_window) - 1,
                "before": F.sum("tokens").over(running_window) - col("tokens"),
                "system": first(system).over(running_window),
            }
        )
    weights = {"number": lit(1), "before": col("tokens")}
    indexed = with_prefix_sums(turns, order, weights, ["conv_id"]).withColumn(
        "key", struct("conv_id")
    )
    system_turns = indexed.filter("number = 0 AND role = 'system'").select(
        "key", system.alias("system")
    )
    return (
        LookupTable(system_turns).join(indexed, ["key"], ["number"], "left").drop("key")
    )


def _group_turns_by_stride(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group turns by the token stride they start in, including the preceding overlap.

    Offsets exclude the system turn, whose tokens are reserved in every window. A stride and its
    overlap add up to the remaining budget, so a group never exceeds the budget by more than its
    last turn.
    """
    system_tokens = coalesce("system.tokens", lit(0))
    is_system = (col("number") == 0) & col("system").isNotNull()
    start = greatest(col("before") - system_tokens, lit(0))
    turns_with_stride = (
        turns.withColumns(
            {
                "start": start,
                "stop": when(is_system, 0).otherwise(start + col("tokens")),
                "room": greatest(budget - system_tokens, lit(1)),
            }
        )
        .withColumn("overlap", least(lit(history), expr("room DIV 2")))
        .withColumn("step", col("room") - col("overlap"))
        .withColumn("home", expr("IF(stop <= room, 0, start DIV step)"))
        .withColumn(
            "stride", explode(sequence("home", expr("(start + overlap) DIV step")))
        )
    )
    turn = struct("role", "text", "tokens").alias("turn")
    member = struct("number", "home", "start", "stop", turn)
    return turns_with_stride.groupBy("conv_id", "stride", "room", "overlap").agg(
        first("system").alias("system"),
        sort_array(collect_list(member)).alias("members"),
    )


def _spans(strides: DataFrame) -> DataFrame:
    """Return one row per window with its `first_turn` index and its `repeated` and `new` turns.

    The last turn of a stride moves to a separate window if it would exceed the token budget.
    """
    new_turns = col("own")
    span = col("span")
    capacity = col("room")

    def fits_budget(turn: Column) -> Column:
        return turn["stop"] - new_turns[0]["start"] <= capacity

    def is_history(turn: Column) -> Column:
        min_start = greatest(
            span[0]["start"] - col("overlap"), element_at(span, -1)["stop"] - capacity
        )
        precedes_span = (turn["number"] < span[0]["number"]) & (turn["stop"] > 0)
        return precedes_span & (turn["start"] >= min_start)

    splits = array(
        F.filter(new_turns, fits_budget),
        F.filter(new_turns, lambda turn: ~fits_budget(turn)),
    )
    system = array_compact(array(when(span[0]["number"] > 0, col("system"))))
    return (
        strides.withColumn(
            "own", F.filter("members", lambda turn: turn["home"] == col("stride"))
        )
        .withColumn("span", explode(F.filter(splits, lambda split: size(split) > 0)))
        .select(
            "conv_id",
            span[0]["number"].alias("first_turn"),
            concat(system, F.filter("members", is_history)["turn"]).alias("repeated"),
            span["turn"].alias("new"),
        )
    )


def _render_windows(spans: DataFrame) -> DataFrame:
    turns = concat("repeated", "new")

    def render_turn(turn: Column, index: Column) -> Column:
        return struct(
            concat(lit(TURN_START), url_encode(turn["role"]), lit("\n")).alias("head"),
            escape(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & (index >= size("repeated"))).alias(
                "is_target"
            ),
        )

    def accumulate_loss_spans(acc: Column, part: Column) -> Column:
        start = acc["end"] + F.length(part["head"])
        length = F.length(part["body"])
        span = struct(start.alias("start"), length.alias("length"))
        updated_spans = array_append(acc["spans"], span)
        return struct(
            (start + length + len(TURN_END)).alias("end"),
            when(part["is_target"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    rendered = transform(
        "parts", lambda part: concat(part.head, part.body, lit(TURN_END))
    )
    return spans.withColumn("parts", transform(turns, render_turn)).select(
        "conv_id",
        "first_turn",
        size("repeated").alias("n_repeated"),
        size("new").alias("n_new"),
        aggregate(turns["tokens"], lit(0).cast("long"), lambda a, b: a + b).alias(
            "n_tokens"
        ),
        array_join(rendered, "").alias("text"),
        aggregate("parts", initial_state, accumulate_loss_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def build_conversation_windows(
    turns: DataFrame,
    budget: int = MAX_WINDOW_TOKENS,
    history: int = MAX_HISTORY_TOKENS,
    tokens: str | None = None,
) -> DataFrame:
    """Split conversations (`conv_id`, `turn`, `role`, `text`) into formatted training windows.

    Each turn is new in exactly one window. A window prefixes its new turns with the conversation's
    leading system turn, if any, and the most recent complete turns within `history` tokens. The
    loss mask covers only new assistant text, so each response is a training target exactly once.
    A conversation that fits in `budget` produces one window. Turns are never truncated: a turn
    that does not fit alongside the system turn becomes the only new turn of a window whose
    `n_tokens` exceeds the budget. `tokens` optionally names a column of exact token counts for the
    text; otherwise counts are estimated.

    Returns `conv_id`, `first_turn` (zero-based index of the first new turn), `n_repeated`, `n_new`,
    `n_tokens`, `text` and `loss_spans` (zero-based `start` and `length`, in code points).

    Null text and roles become empty strings, null turn numbers sort last, and a null `conv_id` is
    a regular grouping key. Ties on turn number are broken by role and text. Duplicate rows are
    kept as separate turns.
    """
    if budget < 1 or history < 0:
        raise ValueError("The budget must be positive and the history not negative")
    token_count = col(tokens) if tokens else estimate_tokens(text_or_empty())
    prepared = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        (greatest(token_count, lit(0)).cast("long") + MARKUP_TOKENS).alias("tokens"),
    )
    return _render_windows(
        _spans(_group_turns_by_stride(_with_prefix_sums(prepared), budget, history))
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted window into an array of turns with their original `role` and `text`."""

    def parse_turn(rendered: Column) -> Column:
        line_end = instr(rendered, "\n")
        role = substring(rendered, len(TURN_START) + 1, line_end - len(TURN_START) - 1)
        body = substr(rendered, line_end + 1)
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract the unescaped text of each loss span in a window."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
