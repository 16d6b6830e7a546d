"""Turns chat records of many layouts into one training format.

The layout of a record is recognised by a fingerprint of its nested field
paths, which selects a declared mapping to canonical turns (role and text).
The turns are then written with a template whose control strings cannot
occur in the texts, and whose assistant texts are marked for the loss.
Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: an example with all of its fields, and the SQL expression of its turns."""

    name: str
    example: str
    turns: str


def _listed(field: str, role: str, text: str) -> str:
    got = f"variant_get(record, '$.{field}', 'array<struct<{role}: string, {text}: string>>')"
    return f"transform({got}, t -> named_struct('role', t.{role}, 'text', t.{text}))"


def _paired(prompt: str, answer: str) -> str:
    return (f"array(named_struct('role', 'user', 'text', {prompt}), "
            f"named_struct('role', 'assistant', 'text', variant_get(record, '$.{answer}', 'string')))")


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


LAYOUTS = (
    Layout("turns", '{"turns": [{"turn": 0, "role": "user", "text": ""}]}', _listed("turns", "role", "text")),
    Layout("messages", '{"messages": [{"role": "user", "content": ""}]}', _listed("messages", "role", "content")),
    Layout("from-value", '{"conversations": [{"from": "human", "value": ""}]}', _listed("conversations", "from", "value")),
    Layout("prompt-completion", '{"prompt": "", "completion": ""}', _paired(_field("prompt"), "completion")),
    Layout("prompt-response", '{"prompt": "", "response": ""}', _paired(_field("prompt"), "response")),
    Layout("question-answer", '{"question": "", "answer": ""}', _paired(_field("question"), "answer")),
    Layout("instruction", '{"instruction": "", "output": ""}', _paired(_field("instruction"), "output")),
    Layout("instruction-input", '{"instruction": "", "input": "", "output": ""}',
           _paired(f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))", "output")),
)
#: Names that other layouts give to the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

_KINDS = r"(?<=[:<] ?)(STRING|BIGINT|VOID|BOOLEAN|DOUBLE|FLOAT|DATE|VARIANT|BINARY|TIMESTAMP(_NTZ)?|DECIMAL\(\d+,\d+\))(?=[,>])"
#: An opening character, backslashes, and the rest of a control string.
_CONTROL = r"([<\[|])(\\*)(?=\||>|/?s>|/?INST\])"
_ESCAPED = r"([<\[|])\\(\\*)(?=\||>|/?s>|/?INST\])"
END = "</s>\n"


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a VARIANT, whatever its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), _KINDS, "-"))


def escape(text: Column) -> Column:
    """One more backslash after the first character of each control string, escaped or not."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``layout`` and ``turns`` to records with a VARIANT column ``record``.

    Both are NULL for a record whose fields no layout has, so that it can be
    looked into. A role of NULL or a text of NULL becomes empty.
    """
    spark = records.sparkSession
    known = spark.createDataFrame([(x.name, x.example) for x in layouts], "layout string, example string")
    known = known.select("layout", fingerprint(F.parse_json("example")).alias("shape"))
    found = records.withColumn("shape", fingerprint(F.col("record"))).join(F.broadcast(known), "shape", "left")
    turns = F.lit(None).cast(TURNS)
    for x in layouts:
        turns = F.when(F.col("layout") == x.name, F.expr(x.turns).cast(TURNS)).otherwise(turns)
    names = F.create_map(*[F.lit(v) for pair in ROLES.items() for v in pair])
    return found.drop("shape").withColumn("turns", turns).withColumn("turns", F.transform("turns", lambda t: F.struct(
        F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))))


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``formatted`` and ``loss`` to the canonical turns of ``records``.

    Each turn is written as ``<|role|>``, a line break, its text and ``</s>``.
    Control strings within roles and texts get a backslash, so they read as
    text. ``loss`` lists where assistant texts stand in ``formatted``: first
    character (from 0) and number of characters.
    """
    found = canonical_turns(records, layouts)
    safe = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learned")))
    found = found.withColumn("safe", safe)
    formatted = F.concat_ws("", F.transform("safe", lambda t: F.concat(t["head"], t["body"], F.lit(END))))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first: int, n: int>>").alias("loss"))

    def add(state: Column, t: Column) -> Column:
        first, n = state["at"] + F.char_length(t["head"]), F.char_length(t["body"])
        span = F.array(F.struct(first.alias("first"), n.alias("n")))
        return F.struct((first + n + len(END)).alias("at"),
                        F.when(t["learned"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    return (found.withColumn("formatted", formatted)
            .withColumn("loss", F.aggregate("safe", empty, add, lambda state: state["loss"])).drop("safe"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as they were."""
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")
    head = r"(?s)^<\|(.*?)\|>\n"
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.regexp_extract(p, head, 1)).alias("role"), unescape(F.regexp_replace(p, head, "")).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text that the loss covers, as it was."""
    return F.concat_ws("", F.transform(loss, lambda s: unescape(F.substring(formatted, s["first"] + 1, s["n"]))))


def records_of_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One record a conversation from a table with a row for each ``turn``, ``role`` and ``text``."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy(id_col).agg(F.to_variant_object(F.struct(turns.alias("turns"))).alias("record"))
