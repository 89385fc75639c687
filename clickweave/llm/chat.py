"""Format conversations for training, from a declarative template.

A template names the markers around each turn, the roles whose text is
learned, and a finite-state machine over roles that says which turn orders
are valid.  The output keeps each conversation as segments of text with a
loss flag, so a tokenizer can mask what is not to be learned.  Control
strings inside a text are escaped, so markers in the output are always the
template's own and the turns can be read back.

Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers, learned roles and turn order of a chat format.

    A turn reads ``turn_start role role_end text turn_end``.  ``order`` maps
    a state to the state that each role leads to; a role it does not list
    makes the conversation invalid.  A valid one ends in a state of
    ``accept``.  ``reserved`` lists more strings that a tokenizer would treat
    as control tokens.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "ready", "user": "asked"},
        "ready": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    accept: tuple[str, ...] = ("answered",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)


def _broken(control: str) -> str:
    return control[0] + ESCAPE + control[1:]


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double every escape sign, then put one inside every control string."""
    doubled = F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(_broken(c))), template.controls, doubled)


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undo :func:`escape`."""
    whole = reduce(lambda t, c: F.replace(t, F.lit(_broken(c)), F.lit(c)), reversed(template.controls), text)
    return F.replace(whole, F.lit(2 * ESCAPE), F.lit(ESCAPE))


def _final_state(turns: Column, template: ChatTemplate) -> Column:
    steps = F.create_map(*(F.lit(x) for x in chain.from_iterable(
        (f"{state} {role}", to) for state, roles in template.order.items() for role, to in roles.items())))
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(
        F.try_element_at(steps, F.concat(state, F.lit(" "), turn["role"])), F.lit("invalid")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One formatted text per conversation.

    Returns ``conv_id``, ``valid`` (the turn order is allowed), ``segments``
    (array of ``text`` and ``loss``) and ``formatted`` (their texts joined).
    Turns are taken in the order of ``turn_col``, those with a NULL turn
    first and ties by role and text; repeated rows are turns of their own.
    NULL roles and texts count as empty ones, and rows with a NULL id form
    one conversation.  Invalid conversations are formatted too.  Other
    columns are ignored.
    """
    text_of = lambda name: F.coalesce(F.col(name), F.lit(""))
    chats = (turns.groupBy(F.col(id_col).alias("conv_id"))
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col(turn_col).alias("turn"), text_of(role_col).alias("role"), text_of(text_col).alias("text"))))
                 .alias("turns")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        piece(F.concat(F.lit(template.turn_start), escape(t["role"], template), F.lit(template.role_end)), F.lit(False)),
        piece(escape(t["text"], template), t["role"].isin(*template.learned)),
        piece(F.lit(template.turn_end), F.lit(False)))))
    return (chats.select("conv_id", _final_state(F.col("turns"), template).isin(*template.accept).alias("valid"),
                         F.explode(F.array(segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"\Q" + template.turn_end + r"\E", -1)
    return F.transform(F.slice(blocks, 1, F.size(blocks) - 1), lambda b: F.struct(
        unescape(F.substr(F.substring_index(b, template.role_end, 1), F.lit(len(template.turn_start) + 1)), template).alias("role"),
        unescape(F.substring_index(b, template.role_end, -1), template).alias("text")))


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss flag, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations and describe what can be read back from the output.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline,
    text, newline for each turn), ``loss_chars``, ``loss_sha256`` (of all
    learned text), ``formatted_chars`` and ``valid``.
    """
    read = format_conversations(turns, template).select(
        "conv_id", "valid", F.length("formatted").cast("bigint").alias("formatted_chars"),
        F.explode(F.array(F.struct(read_turns(F.col("formatted"), template).alias("turns"),
                                   learned_text(F.col("segments"), template).alias("learned")))).alias("out"))
    said = F.array_join(F.transform("out.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("out.turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("out.learned").cast("bigint").alias("loss_chars"), F.sha2("out.learned", 256).alias("loss_sha256"),
                       "formatted_chars", "valid")
