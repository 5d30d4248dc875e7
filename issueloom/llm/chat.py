"""Write conversations as training text and mark what the model learns to say.

A template says how turns are marked, which roles may follow each other and whose words count
towards the loss. A finite-state machine over the roles checks the order of the turns. The output
of a conversation is a list of text segments, each with its loss flag. Control strings inside a
turn are escaped, so a turn can't forge a mark, and can be restored exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is laid out.

    ``order`` maps a state to the roles that may speak next; a role's name is the state after it.
    ``reserved`` lists control strings of other chat formats, which tokenizers may know. The first
    character of a control string must not come again later in any of them."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    after_turn: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def control_pattern(self, slashes: str) -> str:
        """Matches a control string in three parts: its first character, any ``slashes``, the rest."""
        controls = (self.turn_start, self.turn_end, *self.reserved)
        firsts = "".join(sorted({re.escape(x[0]) for x in controls}))
        return f"([{firsts}]){slashes}({'|'.join(re.escape(x[1:]) for x in controls)})"


CHAT = ChatTemplate()


def escaped(text: Column, template: ChatTemplate = CHAT) -> Column:
    r"""Put one more backslash after the first character of every control string: ``</s>`` becomes
    ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``."""
    return F.regexp_replace(text, template.control_pattern(r"(\\*+)"), r"$1\\$2$3")


def unescaped(text: Column, template: ChatTemplate = CHAT) -> Column:
    """Undo ``escaped``: take one backslash away again."""
    return F.regexp_replace(text, template.control_pattern(r"\\(\\*+)"), "$1$2$3")


def _final_state(roles: Column, template: ChatTemplate) -> Column:
    """The machine's state after all ``roles``; 'error' once a role comes out of turn."""
    steps = [F.lit(x) for state, following in template.order.items()
             for role in following for x in (f"{state} {role}", role)]
    after = F.create_map(*steps)
    return F.aggregate(roles, F.lit("start"),
                       lambda state, role: F.coalesce(F.try_element_at(after, F.concat(state, F.lit(" "), role)),
                                                      F.lit("error")))


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per ``conv_id`` with its ``segments`` (text, loss) in order and ``in_order``, which
    says whether the roles follow the template's order.

    ``turns`` has conv_id, turn, role and text. Null roles and texts count as empty. Turns that
    share a number are ordered by role and text, and repeated rows are repeated turns. Rows without
    conv_id form a conversation of their own. Conversations out of order are formatted all the same,
    so the caller decides what to do with them."""
    spoken = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segments(turn: Column) -> Column:
        parts = [
            (F.concat(F.lit(template.turn_start), escaped(turn["role"], template), F.lit(template.role_end)), F.lit(False)),
            (escaped(turn["text"], template), turn["role"].isin(*template.learned)),
            (F.lit(template.turn_end + template.after_turn), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(spoken)).alias("said"))
    return chats.select(
        "conv_id", F.flatten(F.transform("said", segments)).alias("segments"),
        _final_state(F.col("said.role"), template).isin(*template.final).alias("in_order"))


def chat_digests(chats: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Read formatted conversations back and describe them by counts and digests, to prove that
    turns and loss marks survive formatting.

    ``turns_sha256`` covers role, line end, text and line end of every turn; ``loss_sha256`` and
    ``loss_chars`` cover the text that counts towards the loss."""
    text = F.array_join(F.col("segments.text"), "")
    turns = F.slice(F.split(text, re.escape(template.turn_start)), 2, 2**31 - 2)
    close = template.turn_end + template.after_turn
    said = F.transform("turns", lambda x: F.concat(
        unescaped(F.substring(x, F.lit(1), F.length(x) - len(close)), template), F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda x: x["loss"]), lambda x: unescaped(x["text"], template))
    return (chats.withColumns({"turns": turns, "formatted_chars": F.length(text).cast("long"),
                               "learned": F.array_join(learned, "")})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    "formatted_chars", "in_order"))
