"""Conversations of any known record layout as one template with a loss mask.

Collections of instruction data name their fields differently.  The paths of a
record's nested fields are hashed to a fingerprint, which selects a declarative
mapping to canonical turns; a new layout needs one more entry in ``LAYOUTS``.
The turns are then written in one template.  Control strings inside a text are
escaped, so that the template's own marks stay unambiguous and the text can be
read back exactly.
"""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mappings from a record layout to turns.  A list layout names the list and its role and text
# fields; a flat layout gives the role of each field, in order.
LAYOUTS = (
    {"list": "messages", "role": "role", "text": "content"},
    {"list": "conversations", "role": "from", "text": "value"},
    {"list": "turns", "role": "role", "text": "text"},
    {"turns": (("system", "system"), ("prompt", "user"), ("response", "assistant"))},
    {"turns": (("prompt", "user"), ("response", "assistant"))},
    {"turns": (("prompt", "user"), ("completion", "assistant"))},
    {"turns": (("question", "user"), ("answer", "assistant"))},
    {"turns": (("instruction", "user"), ("output", "assistant"))},
    {"turns": (("instruction", "user"), ("input", "user"), ("output", "assistant"))},
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN, END = "<|turn|>", "<|end|>"
# Strings to which chat templates and tokenizers give a meaning, without their first character.
CONTROL_TAIL = r"(?:/?s>|/?INST\]|</?SYS>>|\|[A-Za-z0-9_]*\|>)"


def _paths(layout: dict) -> frozenset[str]:
    if "list" in layout:
        return frozenset((layout["list"] + "[]." + layout["role"], layout["list"] + "[]." + layout["text"]))
    return frozenset(field for field, _ in layout["turns"])


def fingerprint(paths: frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


_BY_FINGERPRINT = {fingerprint(_paths(layout)): layout for layout in LAYOUTS}
_KNOWN_PATHS = frozenset(path for layout in LAYOUTS for path in _paths(layout))


def field_paths(value, prefix: str = "") -> set[str]:
    """Paths of all fields below ``value``; the items of a list share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{prefix}.{k}" if prefix else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, prefix + "[]")}
    return {prefix}


def canonical_turns(record: str | None) -> tuple[str | None, list[dict] | None]:
    """The fingerprint of a JSON record and its turns; no turns if the layout is unknown.

    Fields that no layout uses, such as ids, do not count for the fingerprint.
    """
    try:
        parsed = json.loads(record) if record else None
    except ValueError:
        return None, None
    if not isinstance(parsed, dict):
        return None, None
    key = fingerprint(frozenset(field_paths(parsed) & _KNOWN_PATHS))
    layout = _BY_FINGERPRINT.get(key)
    if layout is None:
        return key, None
    if "list" in layout:
        pairs = [(m.get(layout["role"]), m.get(layout["text"])) for m in parsed[layout["list"]]]
    else:
        pairs = [(role, parsed[field]) for field, role in layout["turns"]]
        pairs = [(r, t) for r, t in pairs if t not in (None, "") or r == "assistant"]
    as_text = lambda v: "" if v is None else v if isinstance(v, str) else json.dumps(v, ensure_ascii=False)
    return key, [{"role": ROLES.get(as_text(r), as_text(r)), "text": as_text(t)} for r, t in pairs]


_TURN = T.StructType().add("role", "string").add("text", "string")


@F.arrow_udf(T.StructType().add("layout", "string").add("turns", T.ArrayType(_TURN)))
def _turns(records: pa.Array) -> pa.Array:
    rows = [canonical_turns(r) for r in records.to_pylist()]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.StructArray.from_arrays(
        [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(turn))], ["layout", "turns"]
    )


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string.

    One that already holds such backslashes gets one more, so
    :func:`unescape` restores every text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*{CONTROL_TAIL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{CONTROL_TAIL})", "$1$2")


def format_turns(turns: Column) -> Column:
    """Turns (``role``, ``text``) in the template: a mark, the role, a line feed, the text and an end mark."""
    shown = lambda t: F.concat(F.lit(TURN), escape(F.replace(t.role, F.lit("\n"), F.lit(" "))), F.lit("\n"), escape(t.text), F.lit(END))
    return F.array_join(F.transform(turns, shown), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, with texts as they were before escaping."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    body = lambda p: F.regexp_replace(p, r"<\|end\|>\z", "")
    turn = lambda b: F.struct(
        unescape(F.substring_index(b, "\n", 1)).alias("role"),
        unescape(F.substring(b, F.instr(b, "\n") + 1, F.length(b))).alias("text"),
    )
    return F.transform(F.transform(parts, body), turn)


def loss_spans(formatted: Column, role: str = "assistant") -> Column:
    """Character ranges (``start`` from 0, ``stop``) of the texts that are trained on, in order."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.size(F.split(formatted, r"<\|turn\|>")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state.at + len(TURN)
        span = F.struct((begin + F.instr(part, "\n")).alias("start"), (begin + F.length(part) - len(END)).alias("stop"))
        spans = F.when(F.substring_index(part, "\n", 1) == role, F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct((begin + F.length(part)).alias("at"), spans.alias("spans"))

    return F.aggregate(parts, start, step, lambda s: s.spans)


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout``, ``formatted`` and ``loss_spans`` to every JSON record.

    A null, malformed or unknown record has null in the last two.
    """
    out = records.withColumn("_chat", _turns(F.col(record)))
    return (
        out.withColumn("layout", F.col("_chat.layout"))
        .withColumn("formatted", format_turns(F.col("_chat.turns")))
        .withColumn("loss_spans", loss_spans(F.col("formatted")))
        .drop("_chat")
    )


def conversation_records(messages: DataFrame) -> DataFrame:
    """One JSON record per conversation of a table with a row per turn.

    Turns are ordered by ``turn``, equal ones by role and text; repeated rows
    stay.  A null role or text is empty.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    row = F.struct("turn", blank("role").alias("role"), blank("text").alias("content"))
    grouped = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    parts = F.transform("rows", lambda r: F.struct(r.role.alias("role"), r.content.alias("content")))
    return grouped.select("conv_id", F.to_json(F.struct(parts.alias("messages"))).alias("record"))
