"""Conversations from mixed record layouts, formatted with a reversible turn template.

Template: each turn is ``<|role|>ROLE<|text|>TEXT<|end|>``. Inside roles and texts every
``<|`` gets a backslash between its two characters, and ``<\\|``, ``<\\\\|`` and so on get one
more. Formatted content thus never holds ``<|``, other text stays as it is, and taking one
backslash away restores the original exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    ``items`` names an array of messages, whose role and text are the fields of ``turns``;
    without ``items``, ``turns`` lists (role, field) pairs of the record itself, and fields
    joined by ``+`` make one text, separated by a blank line.
    """

    turns: tuple[tuple[str, str], ...]
    items: str = ""
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        if self.items:
            return {f"{self.items}[].{field}" for pair in self.turns for field in pair}
        return {field for _, fields in self.turns for field in fields.split("+")}


#: Tried in this order; a record takes the first layout whose fields it has.
LAYOUTS = (
    Layout((("role", "content"),), items="messages"),
    Layout((("role", "text"),), items="messages"),
    Layout((("from", "value"),), items="conversations"),
    Layout((("system", "system"), ("user", "instruction+input"), ("assistant", "output")), optional=("system", "input")),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout((("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout((("system", "system"), ("user", "question"), ("assistant", "answer")), optional=("system",)),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.StructType, prefix: str = "") -> dict[str, T.DataType]:
    """Nested field paths of a schema; ``[]`` stands for the elements of an array."""
    found: dict[str, T.DataType] = {}
    for field in schema.fields:
        path, kind = prefix + field.name, field.dataType
        while isinstance(kind, T.ArrayType):
            path, kind = path + "[]", kind.elementType
        if isinstance(kind, T.StructType):
            found |= field_paths(kind, path + ".")
        else:
            found[path] = kind
    return found


def _present(path: str) -> Column:
    """Whether a record has a value at ``path`` (in any element of an array)."""
    outer, _, inner = path.partition("[].")
    if not inner:
        return F.col(f"`{path}`").isNotNull()
    return F.coalesce(F.exists(F.col(f"`{outer}`"), lambda x: x[inner].isNotNull()), F.lit(False))


def fingerprint(paths: list[str], present=_present) -> Column:
    """Hash of those of ``paths`` at which the record has a value."""
    return F.xxhash64(F.concat_ws("\n", *(F.when(present(p), F.lit(p)) for p in sorted(paths))))


def canonical_turns(records: DataFrame) -> Column:
    """The turns of each record as an array of (role, text), chosen by its fields.

    ``records`` may mix layouts, as a table read from JSON lines does: absent fields are
    NULL. For each layout the record's fingerprint over the layout's fields is compared with
    that of a record that has them all. Other columns do not matter, whatever their names. An
    array of messages without any role or any text still has turns: it takes the layout of its
    texts, or else the first with an array of that name. A record that fits no layout gives
    NULL. Roles of other naming schemes are mapped to system, user and assistant.
    """
    known = {p for p, kind in field_paths(records.schema).items() if isinstance(kind, T.StringType)}
    whole, texts, arrays = [], [], []
    for layout in LAYOUTS:
        need = sorted(layout.paths() - set(layout.optional))
        if not set(need) <= known:
            continue
        fits = fingerprint(need) == fingerprint(need, present=lambda _: F.lit(True))
        if layout.items:
            role, text = layout.turns[0]
            turns = F.transform(F.col(f"`{layout.items}`"), lambda m: F.struct(m[role].alias("role"), m[text].alias("text"))).cast(TURNS)
            texts.append(F.when(_present(f"{layout.items}[].{text}"), turns))
            arrays.append(turns)
        else:
            parts = []
            for role, fields in layout.turns:
                given = [F.nullif(F.col(f"`{f}`"), F.lit("")) for f in fields.split("+") if f in known]
                text = F.concat_ws("\n\n", *given)
                turn = F.struct(F.lit(role).alias("role"), text.alias("text"))
                parts.append(turn if role != "system" else F.when(text != "", turn))
            turns = F.filter(F.array(*parts), lambda t: t.isNotNull())
        whole.append(F.when(fits, turns.cast(TURNS)))
    chosen = F.coalesce(*whole, *texts, *arrays, F.lit(None).cast(TURNS))
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(
        chosen,
        lambda t: F.struct(
            F.coalesce(F.try_element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chat(records: DataFrame) -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans``, replacing columns of those names.

    ``loss_spans`` lists (start, length) in code points of the assistant texts within
    ``formatted``: what a model is trained to write. A record without turns gives an empty
    text and no spans; one of unknown layout gives NULLs.
    """
    kept = [c for c in records.columns if c.lower() not in ("formatted", "loss_spans")]
    turns = F.transform(
        F.col("__turns"),
        lambda t: F.struct(
            F.concat(F.lit("<|role|>"), escape(t["role"]), F.lit("<|text|>")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("learn"),
        ),
    )
    end = "<|end|>"

    def place(state: Column, t: Column) -> Column:
        start, size = state["at"] + F.length(t["head"]), F.length(t["body"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct(
            (start + size + len(end)).alias("at"),
            F.when(t["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (
        records.select(*(F.col(f"`{c}`") for c in kept), canonical_turns(records).alias("__turns"))
        .withColumn("__parts", turns)
        .withColumn("formatted", F.array_join(F.transform("__parts", lambda t: F.concat(t["head"], t["body"], F.lit(end))), ""))
        .withColumn("loss_spans", F.aggregate("__parts", nothing, place)["spans"])
        .drop("__turns", "__parts")
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(F.substr(p, F.lit(9)), "<|text|>", 1)).alias("role"),
            unescape(F.substr(p, F.locate("<|text|>", p) + 8)).alias("text"),
        ),
    )


def turn_records(turns: DataFrame) -> DataFrame:
    """One record (conv_id, messages) per conversation from rows of (conv_id, turn, role, text).

    Turns are ordered by number, NULL first; turns of one number by role and text, and
    repeated rows stay repeated. Rows without conv_id share the conversation NULL. A
    conversation is formatted as one text, so one task holds it whole.
    """
    message = F.struct("turn", "role", "text")
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from the formatted text and its loss
    spans. A NULL role or text counts as empty."""
    chats = format_chat(turn_records(turns.select("conv_id", "turn", "role", "text")))
    learnt = F.array_join(
        F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"]))), ""
    )
    back = chats.withColumn("turns", parse_chat(F.col("formatted"))).withColumn("learnt", learnt)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
