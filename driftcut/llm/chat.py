"""Chat formatting: render conversations as templated training windows within a token budget."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    inline,
    instr,
    least,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from driftcut.llm.expressions import before, let, prefix_scan, span
from driftcut.operators.ordering import assign_chunks, number_rows


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, a newline, the text and ``closing``.

    In roles and texts, ``&`` and the first character of every control string are escaped as numeric
    character references, as in ``&#60;/s>``. Newlines in roles are escaped too. ``reserved`` lists
    the model's additional control strings. No control string may overlap itself or another.
    """

    opening: str = "<s>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def _references(self, *extra_controls: str) -> list[tuple[Column, Column]]:
        controls = ("&", self.opening, self.closing, *self.reserved, *extra_controls)
        return [
            (lit(control), lit(f"&#{ord(control[0])};{control[1:]}"))
            for control in controls
        ]

    def escape(self, text: Column, *extra_controls: str) -> Column:
        for control, escaped in self._references(*extra_controls):
            text = replace(text, control, escaped)
        return text

    def unescape(self, text: Column, *extra_controls: str) -> Column:
        for control, escaped in reversed(self._references(*extra_controls)):
            text = replace(text, escaped, control)
        return text

    def render(self, role: Column, text: Column) -> Column:
        parts = (
            lit(self.opening),
            self.escape(role, "\n"),
            lit("\n"),
            self.escape(text),
        )
        return concat(*parts, lit(self.closing))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substr(
                substring_index(rendered_turn, "\n", 1), lit(len(self.opening) + 1)
            )
            text = substr(rendered_turn, instr(rendered_turn, "\n") + 1)
            return struct(
                self.unescape(role, "\n").alias("role"),
                self.unescape(text).alias("text"),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the size of a window and on the history it repeats from preceding turns.

    Windows are selected within sections of ``section_turns`` turns, so that arbitrarily long
    conversations are distributed across tasks. A window always ends at a section boundary at the latest.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 512

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.section_turns
        ):
            raise ValueError(f"impossible limits: {self}")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per four letters or digits of a word, plus one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into formatted windows.

    Each window holds as many complete new turns as fit the budget, prefixed with the conversation's
    leading system turn, if any, and a limited history. The result has one row per window:

    - ``conv_id``, and ``first_turn``: the 1-based position of its first new turn;
    - ``text`` and ``n_tokens``;
    - ``repeated_turns``: the number of leading turns repeated from earlier windows;
    - ``loss_spans``: code point spans of the new assistant texts, so each is a training target exactly once;
    - ``over_budget``: whether its single new turn plus the system turn exceeds the budget. Turns are
      never truncated.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no windows.
    """
    conversation_keys = ["id", "anonymous"]
    normalised = turns.selectExpr(
        "coalesce(conv_id, 0) AS id",
        "conv_id IS NULL AS anonymous",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    numbered = number_rows(
        normalised, ["unnumbered", "turn", "role", "text"], conversation_keys
    )
    rendered = numbered.withColumn("marked", template.render(col("role"), col("text")))
    turn_struct = struct(
        "position",
        expr("role = 'system' AND position = 1 AS pinned"),
        expr(f"(position - 1) div {budget.section_turns} < stretch AS borrowed"),
        expr("role = 'assistant' AS target"),
        count_tokens(col("marked")).cast("long").alias("tokens"),
        "marked",
    )
    sections = (
        _assign_sections(rendered, budget)
        .groupBy(*conversation_keys, "stretch")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )

    def build_windows(section: Column, token_totals: Column) -> Column:
        return transform(
            _select_windows(section, token_totals, budget),
            lambda bounds: _render_window(section, bounds, template),
        )

    return sections.select(
        expr("if(anonymous, NULL, id) AS conv_id"),
        inline(let(col("turns"), prefix_scan(col("turns.tokens")), body=build_windows)),
    ).withColumn("over_budget", col("n_tokens") > budget.tokens)


def _assign_sections(numbered: DataFrame, budget: TokenBudget) -> DataFrame:
    """Add the section index ``stretch``, replicating the system turn and preceding history into each section."""
    overlap_sql = f"if(role = 'system' AND position = 1, age, {budget.history_turns})"
    return assign_chunks(numbered, budget.section_turns, overlap_sql)


def _select_windows(
    section: Column, token_totals: Column, budget: TokenBudget
) -> Column:
    """Return each window's turn indexes: ``[history, first)`` is repeated and ``[first, end)`` is new."""
    n_pinned = section[0]["pinned"].cast("int")

    def sum_tokens(start: Column, end: Column) -> Column:
        return before(token_totals, end) - before(token_totals, start)

    def fits_budget(start: Column, end: Column) -> Column:
        return (
            sum_tokens(lit(0), least(n_pinned, start)) + sum_tokens(start, end)
            <= budget.tokens
        )

    def open_window(first: Column) -> Column:
        min_start = least(greatest(first - budget.history_turns, n_pinned), first)
        valid_starts = F.filter(
            sequence(min_start, first),
            lambda start: (sum_tokens(start, first) <= budget.history_tokens)
            & fits_budget(start, first + 1),
        )
        return struct(
            coalesce(get(valid_starts, 0), first).alias("history"), first.alias("first")
        )

    def add_turn(windows: Column, index: Column) -> Column:
        fits_last_window = fits_budget(element_at(windows, -1)["history"], index + 1)
        return when(fits_last_window, windows).otherwise(
            array_append(windows, open_window(index))
        )

    def close_windows(windows: Column) -> Column:
        ends = array_append(F.slice(windows["first"], 2, size(windows)), size(section))
        return zip_with(windows, ends, lambda window, end: window.withField("end", end))

    def scan_turns(first: Column) -> Column:
        remaining_indexes = F.slice(
            sequence(first, size(section) - 1), 2, size(section)
        )
        return aggregate(
            remaining_indexes, array(open_window(first)), add_turn, close_windows
        )

    return let(size(F.filter(section, lambda turn: turn["borrowed"])), body=scan_turns)


def _render_window(section: Column, bounds: Column, template: ChatTemplate) -> Column:
    header_length = len(f"{template.opening}assistant\n")

    def build_window(turns: Column, end_offsets: Column) -> Column:
        n_repeated = size(turns) - (bounds["end"] - bounds["first"])

        def get_loss_span(turn: Column, i: Column) -> Column:
            text_span = span(
                before(end_offsets, i) + header_length,
                end_offsets[i] - len(template.closing),
            )
            return when(turn["target"] & (i >= n_repeated), text_span)

        return struct(
            section[bounds["first"]]["position"].alias("first_turn"),
            array_join(turns["marked"], "").alias("text"),
            aggregate(
                turns["tokens"], lit(0).cast("long"), lambda acc, n: acc + n
            ).alias("n_tokens"),
            n_repeated.alias("repeated_turns"),
            F.filter(
                transform(turns, get_loss_span), lambda loss_span: loss_span.isNotNull()
            ).alias("loss_spans"),
        )

    def build_with_offsets(turns: Column) -> Column:
        return let(
            turns,
            prefix_scan(transform(turns, lambda turn: length(turn["marked"]))),
            body=build_window,
        )

    system_prefix = F.slice(
        section, 1, (section[0]["pinned"] & (bounds["history"] > 0)).cast("int")
    )
    window_turns = F.slice(
        section, bounds["history"] + 1, bounds["end"] - bounds["history"]
    )
    return let(concat(system_prefix, window_turns), body=build_with_offsets)


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted window into its ``new_turns`` and the unescaped ``loss_text`` under its loss mask."""
    text = col("text")
    target_texts = transform(
        "loss_spans",
        lambda bounds: template.unescape(
            substr(text, bounds["start"] + 1, bounds["end"] - bounds["start"])
        ),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.filter(template.parse(text), lambda _, i: i >= col("repeated_turns")).alias(
            "new_turns"
        ),
        array_join(target_texts, "").alias("loss_text"),
        length(text).alias("formatted_chars"),
    )
