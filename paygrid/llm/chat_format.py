"""Chat formatting: records in any known layout become one training text with a loss mask.

The nested field paths of each record are hashed, and the hash selects the
mapping from that layout to canonical turns (role and text). Only paths that
some layout reads count, so records may carry any other fields. Everything is
built from Spark's own functions.

The template writes a turn as ``<s>[INST]role``, a line break, the text and
``[/INST]``, and an assistant's turn as its text and ``</s>``. A control string
inside a text gets a backslash after its first character, and one more if it
has some already, so that texts can be restored exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<s>[INST]", "[/INST]", "</s>"
PLAIN = r"(<|\[)(\\*)(/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(/?s>|/?INST\])"

#: Texts of any length that a column can hold are read.
JSON = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Layout:
    """``paths``: the fields that carry its turns, written ``list[].field`` for a list of objects. ``turns``: a parsed record's array of (role, text)."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[Column], Column]


def _turn(role: str | Column, text: Column) -> Column:
    return F.struct(F.coalesce(F.lit(role) if isinstance(role, str) else role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _listed(path: str, role: str, text: str, names: dict[str, str] | None = None) -> Callable[[Column], Column]:
    """Turns from a list of objects; ``names`` translates role names."""
    def turns(record: Column) -> Column:
        named = lambda r: F.coalesce(*[F.when(r == old, new) for old, new in (names or {}).items()], r)
        return F.transform(record[path], lambda x: _turn(named(x[role]), x[text]))
    return turns


def _fields(**roles: str) -> Callable[[Column], Column]:
    """Turns from single fields, in order: role=field, or role=field+field to join two by an empty line."""
    def turns(record: Column) -> Column:
        return F.array(*[_turn(role, F.concat_ws("\n\n", *[record[f] for f in fields.split("+")])) for role, fields in roles.items()])
    return turns


LAYOUTS = (
    Layout("messages", ("messages[].content", "messages[].role"), _listed("messages", "role", "content")),
    Layout("conversations", ("conversations[].from", "conversations[].value"),
           _listed("conversations", "from", "value", {"human": "user", "gpt": "assistant"})),
    Layout("prompt", ("completion", "prompt"), _fields(user="prompt", assistant="completion")),
    Layout("instruction", ("instruction", "output"), _fields(user="instruction", assistant="output")),
    Layout("instruction with input", ("input", "instruction", "output"), _fields(user="instruction+input", assistant="output")),
)


def _lists(layouts: tuple[Layout, ...]) -> dict[str, list[str]]:
    """The lists that layouts read, each with the fields of its objects."""
    lists: dict[str, list[str]] = {}
    for name, _, field in sorted({p.partition("[].") for x in layouts for p in x.paths if "[]." in p}):
        lists.setdefault(name, []).append(field)
    return lists


def field_paths(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Which of the paths that layouts read a JSON record has, in order; null if it is no JSON object.

    An empty list counts as having the fields of the first layout that reads it.
    """
    known = sorted({p for x in layouts for p in x.paths})
    lists = _lists(layouts)
    items = F.from_json(record, ", ".join(f"`{name}` array<string>" for name in lists), JSON) if lists else None
    none = F.array().cast("array<string>")

    def inner(name: str) -> Column:
        first = next(own for x in layouts if (own := [p for p in x.paths if p.startswith(f"{name}[].")]))
        fields = F.flatten(F.transform(items[name], lambda item: F.coalesce(F.json_object_keys(item), none)))
        return F.coalesce(F.when(F.size(items[name]) == 0, F.array(*map(F.lit, first))).otherwise(
            F.transform(fields, lambda field: F.concat(F.lit(f"{name}[]."), field))), none)

    return F.array_intersect(F.array(*map(F.lit, known)), F.concat(F.json_object_keys(record), *map(inner, lists)))


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``fingerprint``, ``layout`` and ``turns`` in place of the JSON text ``record``.

    Turns are null where the text is no JSON object, where no layout has its
    fingerprint (which then tells the mapping that is missing), and where a list
    of turns holds anything but objects. An empty list gives no turns.
    """
    plain = sorted({p for x in layouts for p in x.paths if "[]." not in p})
    schema = ", ".join([f"`{name}` string" for name in plain] + [
        f"`{name}` array<struct<{','.join(f'`{field}`:string' for field in fields)}>>" for name, fields in _lists(layouts).items()])
    digest = lambda paths: F.xxhash64(F.array_join(paths, ","))
    parsed = (records.withColumn("fingerprint", digest(field_paths(F.col(record), layouts)))
              .withColumn(record, F.from_json(record, schema, JSON)))
    known = [(F.col("fingerprint") == digest(F.array(*map(F.lit, sorted(x.paths)))), x) for x in layouts]
    return (parsed.withColumn("layout", F.coalesce(*[F.when(fits, x.name) for fits, x in known]))
            .withColumn("turns", F.coalesce(*[F.when(fits, x.turns(F.col(record))) for fits, x in known])).drop(record))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, PLAIN, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turns(chats: DataFrame) -> DataFrame:
    """``chats`` with ``segments`` in place of ``turns``: pieces of the formatted text, each with whether it counts for the loss.

    Only an assistant's own words count. The formatted text is all segments in
    a row. Role names are written URL-encoded, as they must not hold a line break.
    """
    def segments(turn: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        header = F.concat(F.lit(OPEN), F.url_encode(turn["role"]), F.lit("\n"), escape(turn["text"]), F.lit(CLOSE))
        return F.when(turn["role"] == "assistant", F.array(piece(escape(turn["text"]), True), piece(F.lit(END), False))).otherwise(F.array(piece(header, False)))

    return chats.withColumn("segments", F.flatten(F.transform("turns", segments))).drop("turns")


def formatted_text() -> Column:
    return F.array_join(F.transform("segments", lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role and text) that a formatted text was made from."""
    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(OPEN) + 1), F.length(part) - len(OPEN) - len(CLOSE))
        role = F.substring_index(body, "\n", 1)
        return F.when(part.startswith(OPEN), _turn(F.url_decode(role), unescape(F.substr(body, F.length(role) + 2)))).otherwise(
            _turn("assistant", unescape(F.substr(part, F.lit(1), F.length(part) - len(END)))))

    return F.transform(F.filter(F.split(text, r"(?<=\[/INST\]|</s>)"), lambda part: part != ""), turn)


def loss_text() -> Column:
    """The words that count for the loss, as they were before escaping."""
    return F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
