"""Chat records of many layouts as marked-up training text.

Records that come together from different sources, such as lines of JSON read
into one table, keep their turns under different names.  Which fields a record
fills, nested ones included, tells its layout: the paths of these fields are
hashed, and the hash selects a mapping that says where roles and texts stand.

Each turn then becomes ``<turn role>text</turn>`` and a line break.  Such marks
inside a text get a backslash after their first sign, one more if they have
some already, so the turns can be read back exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

CLOSED = "</turn>\n"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class One:
    """One turn of a fixed role; its text joins those of ``fields`` that are filled, a blank line between them.

    A turn without any filled field is empty, or left out if ``optional``.
    """

    role: str
    fields: tuple[str, ...]
    optional: bool = False


@dataclass(frozen=True)
class Each:
    """One turn for each element of ``items``, with the names of roles that differ from the canonical ones."""

    items: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """The field paths of a record (``?``: may be missing; ``[]``: inside of a list) and the turns they hold."""

    fields: tuple[str, ...]
    turns: tuple[One | Each, ...]

    def shapes(self) -> Iterator[tuple[str, ...]]:
        """Every set of paths that a record of this layout can fill."""
        for chosen in product(*([f[:-1], None] if f.endswith("?") else [f] for f in self.fields)):
            yield tuple(sorted(f for f in chosen if f))


LAYOUTS = (
    Layout(("messages", "messages[].role?", "messages[].content?"), (Each("messages", "role", "content"),)),
    Layout(("conversations", "conversations[].from?", "conversations[].value?"),
           (Each("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),)),
    Layout(("prompt", "response?"), (One("user", ("prompt",)), One("assistant", ("response",)))),
    Layout(("prompt", "completion"), (One("user", ("prompt",)), One("assistant", ("completion",)))),
    Layout(("instruction", "input?", "output?", "system?"),
           (One("system", ("system",), optional=True), One("user", ("instruction", "input")), One("assistant", ("output",)))),
)


def _filled(value: Column, kind: DataType, path: str) -> Iterator[tuple[str, Column]]:
    """Each field path at or below ``path``, and whether a value stands there."""
    if isinstance(kind, StructType):
        for part in kind:
            own, below = value[part.name], f"{path}.{part.name}".lstrip(".")
            yield below, own.isNotNull()
            yield from _filled(own, part.dataType, below)
    elif isinstance(kind, ArrayType):
        def anywhere(place: int) -> Column:
            return F.exists(value, lambda x: F.coalesce([*_filled(x, kind.elementType, f"{path}[]")][place][1], F.lit(False)))
        for place, (below, _) in enumerate(_filled(F.lit(None), kind.elementType, f"{path}[]")):
            yield below, anywhere(place)


def fingerprint(record: Column, kind: StructType) -> Column:
    """A hash of the sorted paths of all fields that ``record`` fills."""
    paths = sorted(_filled(record, kind, ""), key=lambda x: x[0])
    return F.xxhash64(F.concat_ws("\n", *(F.when(there, F.lit(path)) for path, there in paths)))


def canonical_turns(rows: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record: str = "record", into: str = "turns") -> DataFrame:
    """``rows`` with the turns of the struct column ``record`` in ``into``, as a list of ``(role, text)``.

    Null roles and texts are empty.  Records whose filled fields fit no layout
    give null, as does a null record; of layouts that share a set of fields the
    first applies.  A column already named ``into`` is replaced.
    """
    kind = rows.schema[record].dataType
    whole = F.col(record)

    def at(path: str) -> Column:
        value, below = whole, kind
        for name in path.split("."):
            if name not in below.fieldNames():
                return F.lit(None).cast("string")
            value, below = value[name], below[name].dataType
        return value

    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def turns_of(part: One | Each) -> Column:
        if isinstance(part, One):
            texts = [at(path).cast("string") for path in part.fields]
            one = F.array(turn(F.lit(part.role), F.concat_ws("\n\n", *texts)))
            return F.when(F.coalesce(*texts).isNotNull(), one).otherwise(F.array().cast(TURNS)) if part.optional else one
        inside = next((f.dataType.elementType for f in kind if f.name == part.items and isinstance(f.dataType, ArrayType)), StructType())
        if not {part.role, part.text} <= set(inside.fieldNames()):
            return F.lit(None).cast(TURNS)

        def named(x: Column) -> Column:
            role = x[part.role].cast("string")
            for given, canonical in part.names.items():
                role = F.when(x[part.role] == given, F.lit(canonical)).otherwise(role)
            return turn(role, x[part.text].cast("string"))
        return F.transform(at(part.items), named)

    found, seen = F.lit(None).cast(TURNS), set()
    cases: list[tuple[Column, Column]] = []
    for layout in layouts:
        shapes = [s for s in layout.shapes() if s not in seen]
        seen.update(shapes)
        known = F.col("_fields").isin(*(F.xxhash64(F.lit("\n".join(s))) for s in shapes)) if shapes else F.lit(False)
        cases.append((known, F.concat(*map(turns_of, layout.turns))))
    for known, turns in reversed(cases):
        found = F.when(known, turns).otherwise(found)
    marked = rows.drop(into).withColumn("_fields", F.when(whole.isNotNull(), fingerprint(whole, kind)))
    return marked.withColumn(into, found).drop("_fields")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def segments(turns: Column, learned: Callable[[Column], Column] = lambda role: role == "assistant") -> Column:
    """The training text of ``turns`` as a list of ``(text, loss)``: joined, the texts give the whole.

    ``loss`` marks what the model learns to write: the texts of the roles that
    are ``learned``, without the marks around them.  Null for null turns; no
    turns give an empty list.
    """
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit("<turn "), F.url_encode(t.role), F.lit(">")), no), piece(escaped(t.text), learned(t.role)), piece(F.lit(CLOSED), no))))


def whole_text(parts: Column) -> Column:
    """The training text that ``segments`` cut into parts."""
    return F.array_join(F.transform(parts, lambda p: p.text), "")


def turns_of(text: Column) -> Column:
    """The turns that a training text holds, as a list of ``(role, text)``."""
    mark = "^<turn ([^>]*)>"
    closed = F.filter(F.split(text, CLOSED), lambda x: x != "")
    return F.transform(closed, lambda x: F.struct(F.url_decode(F.regexp_extract(x, mark, 1)).alias("role"), unescaped(F.regexp_replace(x, mark, "")).alias("text")))
