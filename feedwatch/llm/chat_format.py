"""Formatting chats of different layouts with one template.

A layout is declared by its fields and an expression that yields its turns. The
nested field paths of a table, or of a single JSON record, are hashed; this
fingerprint selects the layout. Canonical turns are then written with one
template. Control strings inside roles and texts are escaped, so that the
turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """``turns`` is SQL for an array of (role, text) over the fields."""

    fields: str
    turns: str


LAYOUTS = (
    Layout("messages array<struct<role string, content string>>", "transform(messages, m -> struct(m.role AS role, m.content AS text))"),
    Layout(
        "conversations array<struct<from string, value string>>",
        "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))",
    ),
    Layout("prompt string, response string", "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, response AS text))"),
    Layout("prompt string, completion string", "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))"),
    Layout("instruction string, output string", "array(struct('user' AS role, instruction AS text), struct('assistant' AS role, output AS text))"),
    Layout(
        "instruction string, input string, output string",
        "array(struct('user' AS role, concat_ws('\\n\\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))",
    ),
)
#: One row per turn; the rows of a conversation share its id.
TURN_ROWS = Layout("turn long, role string, text string", "")


def field_paths(schema: T.StructType) -> set[str]:
    """Paths of the leaf fields, like ``messages[].role``."""
    found = set()

    def walk(kind: T.DataType, path: str) -> None:
        if isinstance(kind, T.ArrayType):
            walk(kind.elementType, f"{path}[]")
        elif isinstance(kind, T.StructType):
            for f in kind.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        else:
            found.add(path)

    walk(schema, "")
    return found


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layouts(*more: Layout) -> tuple[list[set[str]], dict[str, Layout]]:
    """The field paths that each layout needs, those with most first, and the layouts by fingerprint."""
    paths = {layout: field_paths(T.StructType.fromDDL(layout.fields)) for layout in (*LAYOUTS, *more)}
    return sorted(paths.values(), key=len, reverse=True), {fingerprint(p): layout for layout, p in paths.items()}


def _turn_rows(df: DataFrame, turns: Column) -> DataFrame:
    rows = df.select("conv_id", F.posexplode(turns.cast(TURNS)).alias("turn", "t"))
    return rows.select("conv_id", F.col("turn").cast("long"), "t.role", "t.text")


def canonical_turns(chats: DataFrame) -> DataFrame:
    """Rows ``conv_id``, ``turn``, ``role``, ``text`` of a table in any known layout.

    The layout is the one that needs most of the table's fields; all others are
    ignored, whatever their names. A table that fits none is an error. An empty
    table gives no rows.
    """
    needed, by_fingerprint = layouts(TURN_ROWS)
    layout = next((by_fingerprint[fingerprint(paths)] for paths in needed if paths <= field_paths(chats.schema)), None)
    if layout is None:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(chats.schema))}")
    if layout is TURN_ROWS:
        return chats.select("conv_id", F.col("turn").cast("long"), "role", "text")
    return _turn_rows(chats, F.expr(layout.turns))


def canonical_turns_of_json(records: DataFrame, column: str = "record") -> DataFrame:
    """Like ``canonical_turns`` for a column of JSON objects, each in a layout of its own.

    A record that matches no layout, null and malformed ones included, yields
    one row with null ``turn``, ``role`` and ``text``.
    """
    needed, by_fingerprint = layouts()
    record = F.col(column)
    lists = sorted({p.split("[]")[0] for paths in needed for p in paths if "[]" in p})

    def keys_in(name: str) -> Column:
        keys = F.json_object_keys(F.get_json_object(record, f"$.{name}[0]"))
        return F.transform(keys, lambda key: F.concat(F.lit(f"{name}[]."), key))

    nested = map(keys_in, lists)
    empty = F.array().cast("array<string>")
    paths = F.array_distinct(F.concat(*(F.coalesce(p, empty) for p in (F.json_object_keys(record), *nested))))
    options = [F.array(*map(F.lit, sorted(p))) for p in needed]
    paths = F.coalesce(*(F.when(F.size(F.array_except(option, paths)) == 0, option) for option in options))
    fields = {f.name: f for layout in LAYOUTS for f in T.StructType.fromDDL(layout.fields)}
    parsed = records.select(
        "conv_id",
        F.sha2(F.array_join(paths, "\n"), 256).alias("fingerprint"),
        F.from_json(record, T.StructType(list(fields.values()))).alias("fields"),
    ).select("conv_id", "fingerprint", "fields.*")
    turns = F.lit(None).cast(TURNS)
    for found, layout in by_fingerprint.items():
        turns = F.when(F.col("fingerprint") == found, F.expr(layout.turns).cast(TURNS)).otherwise(turns)
    rows = parsed.select("conv_id", F.posexplode_outer(turns).alias("turn", "t"))
    return rows.select("conv_id", F.col("turn").cast("long"), "t.role", "t.text")


def _escaped(text: Column) -> Column:
    """No ``<|`` is left, and every backslash starts a pair."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescaped(text: Column) -> Column:
    plain = lambda part: F.replace(F.replace(part, F.lit("\\|"), F.lit("|")), F.lit("\\n"), F.lit("\n"))
    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    The spans are the start and length, in UTF-8 bytes, of the assistant's texts
    in ``formatted``: the part a model is trained to write. Turns are ordered by
    ``turn``, then role and text; repeated rows stay. Null roles and texts count
    as empty, and a null ``conv_id`` is a conversation of its own.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.concat(F.lit(START), F.replace(_escaped(role), F.lit("\n"), F.lit("\\n")), F.lit("\n")).alias("head"),
        _escaped(text).alias("body"),
    ).withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.octet_length("piece").cast("long")).over(before), F.lit(0))
    rows = rows.withColumn("at", at)
    loss = F.struct((F.col("at") + F.octet_length("head")).alias("start"), F.octet_length("body").cast("long").alias("length"))
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece"))).alias("pieces"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", loss))).alias("loss_spans"),
    )
    return chats.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")


def read_back(chats: DataFrame) -> DataFrame:
    """The turns and the text under the loss mask, read from the output of ``formatted``.

    Returns ``conv_id``, ``formatted``, ``turns`` (array of role and text) and ``loss_text``.
    """
    pieces = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda p: p != "")
    body = lambda p: F.substring(p, len(START) + 1, F.length(p))
    turn = lambda p: F.struct(
        _unescaped(F.substring_index(body(p), "\n", 1)).alias("role"),
        _unescaped(F.substring(body(p), F.instr(body(p), "\n") + 1, F.length(p))).alias("text"),
    )
    data = F.encode("formatted", "utf-8")
    span = lambda s: _unescaped(F.decode(F.substring(F.col("data"), (s["start"] + 1).cast("int"), s["length"].cast("int")), "utf-8"))
    return chats.withColumn("data", data).select(
        "conv_id", "formatted", F.transform(pieces, turn).alias("turns"), F.array_join(F.transform("loss_spans", span), "").alias("loss_text")
    )


def format_digests(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from what ``read_back`` finds in them."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
