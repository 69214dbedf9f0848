"""Bringing chat records of different layouts into one marked-up training format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


# Declarative mappings. Each has the nested fields of a layout, the schema to read them with, and
# the turns as SQL over the parsed record `r`. The fields are written as Spark describes a parsed
# record, names in order and without types.
LAYOUTS = (
    ("OBJECT<role, text>", "role string, text string", f"array({_turn('r.role', 'r.text')})"),
    ("OBJECT<content, role>", "role string, content string", f"array({_turn('r.role', 'r.content')})"),
    (
        "OBJECT<prompt, response>",
        "prompt string, response string",
        f"array({_turn("'user'", 'r.prompt')}, {_turn("'assistant'", 'r.response')})",
    ),
    (
        "OBJECT<completion, prompt>",
        "prompt string, completion string",
        f"array({_turn("'user'", 'r.prompt')}, {_turn("'assistant'", 'r.completion')})",
    ),
    (
        "OBJECT<input, instruction, output>",
        "instruction string, input string, output string",
        f"array({_turn("'user'", r"concat_ws('\n\n', r.instruction, nullif(r.input, ''))")}, "
        f"{_turn("'assistant'", 'r.output')})",
    ),
    (
        "OBJECT<messages: ARRAY<OBJECT<content, role>>>",
        "messages array<struct<role:string,content:string>>",
        f"transform(r.messages, m -> {_turn('m.role', 'm.content')})",
    ),
    (
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
        "conversations array<struct<from:string,value:string>>",
        "transform(r.conversations, m -> "
        + _turn("case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end", "m.value")
        + ")",
    ),
)
SCALAR_TYPES = r": (?:VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|STRING|DATE|TIMESTAMP\w*|BINARY|DECIMAL\(\d+,\d+\))"

START, END = "<|im_start|>", "<|im_end|>"


def schema_fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field names; NULL for text that is not JSON."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(F.try_parse_json(record)), SCALAR_TYPES, ""))


def field_names(kind: DataType) -> str:
    """The nested field names of a type, written like those of a JSON record."""
    if isinstance(kind, ArrayType):
        return f"ARRAY<{field_names(kind.elementType)}>"
    if isinstance(kind, StructType):
        inner = {f.name: field_names(f.dataType) for f in kind.fields}
        return f"OBJECT<{', '.join(f'{name}: {below}' if below else name for name, below in sorted(inner.items()))}>"
    return ""


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple = LAYOUTS) -> DataFrame:
    """Adds `turns`, an array of (role, text), to rows with a record in any known layout.

    The layout is recognised by the fingerprint of the record's fields. `record` is a column of JSON
    texts or of structs. JSON records of unknown layouts, those over Spark's limit for parsing, and
    texts that are not JSON have NULL turns and their fingerprint in `layout`, to count them by. A
    struct column has one layout for all rows, of any length; an unknown one is an error.
    """
    kind = records.schema[record].dataType
    is_struct = isinstance(kind, StructType)
    if is_struct and field_names(kind) not in [fields for fields, _, _ in layouts]:
        raise ValueError(f"no mapping for records with the fields {field_names(kind)}")
    layout = F.xxhash64(F.lit(field_names(kind))) if is_struct else schema_fingerprint(F.col(record))
    rows = records.withColumn("layout", layout)
    turns = "cast(null as array<struct<role:string,text:string>>)"
    quoted = f"`{record}`"
    for fields, schema, mapping in layouts:
        if is_struct and fields != field_names(kind):
            continue
        # The one-element transform names the record `r`, so that it is parsed once.
        parsed = quoted if is_struct else f"from_json({quoted}, '{schema}')"
        found = f"transform(array({parsed}), r -> {mapping})[0]"
        turns = (
            f"if(layout = xxhash64('{fields}'), cast({found} as array<struct<role:string,text:string>>), {turns})"
        )
    return rows.withColumn("turns", F.expr(turns))


def _escaped(text: Column) -> Column:
    """Puts one more backslash between `<` and `|`, so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_line(role: Column) -> Column:
    return F.replace(F.replace(_escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(line: Column) -> Column:
    return _unescaped(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation with its text in parts, each marked as bearing loss or not.

    `turns` has conv_id, turn, role and text; other columns are ignored. Each row passes through its
    layout's mapping. Turns follow in order of turn, NULL first, then role and text; repeated rows
    are repeated turns. A turn reads `<|im_start|>role`, a line feed, its text and `<|im_end|>`.
    What assistants say bears loss, the marks do not. Control strings within texts are escaped, and
    `read_chat` brings them back. NULL roles and texts are empty.

    Returns conv_id and segments, an array of (text, loss); the texts joined are the training text.
    """
    rows = canonical_turns(turns.select("conv_id", "turn", F.struct("role", "text").alias("record")))
    rows = rows.select("conv_id", "turn", F.posexplode("turns").alias("part", "said")).select(
        "conv_id",
        F.struct(
            "turn",
            "part",
            F.coalesce("said.role", F.lit("")).alias("role"),
            F.coalesce("said.text", F.lit("")).alias("text"),
        ).alias("said"),
    )
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segments(said: Column) -> Column:
        return F.array(
            F.struct(
                F.concat(F.lit(START), _role_line(said["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")
            ),
            F.struct(_escaped(said["text"]).alias("text"), (said["role"] == "assistant").alias("loss")),
            F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")),
        )

    return chats.select("conv_id", F.flatten(F.transform("said", segments)).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text that bears loss, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def read_chat(text: Column) -> Column:
    """The (role, text) turns of a training text."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        said = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END) - 1)
        return F.struct(_role(role).alias("role"), _unescaped(said).alias("text"))

    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back and returns counts and digests of what was read."""
    chats = format_chats(turns).select(
        "conv_id", training_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss")
    )
    chats = chats.select("conv_id", "text", "loss", read_chat(F.col("text")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
