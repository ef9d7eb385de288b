"""Strict reading of JSON payloads inside the JVM.

``from_json`` alone is too forgiving for payments. It ignores whatever follows the first value,
reads the number 7 as the string "7", and reports a cut message just like one with a single field
of the wrong type. Here a payload is either one whole JSON value or unreadable, and a field of
another JSON type is null without harming its neighbours.

Fields may be declared ``string``, ``double``, ``int`` or ``bigint``. The expressions are composed
as SQL text, because a record has dozens of fields and every Column call is a trip to the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schemas import Fields, to_ddl

_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'refused')"
)
_ARRAY_START_PATTERN = r"\A[ \t\r\n]*+\["
_NON_STRING_LINE_PATTERN = (
    r'(?m)^(?:[\[{]|(?:true|false|"-?Infinity"|-?[0-9]++(?:[.eE][-+.eE0-9]*+)?)$)'
)
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

# Put at the start of every string, this tells strings from other values that were read as text.
_STRING_MARKER = "~"

_ITEMS_EXPR = "get(parsed.items, 1)"


def json_object(text: str, fields: Fields) -> Column:
    """The ``fields`` of the JSON object in column ``text`` as a struct; null if it holds none."""
    return F.expr(
        f"get({_parse_objects(_wrap_in_brackets(text), fields, several='false')}, 0)"
    )


def json_objects(text: str, fields: Fields) -> Column:
    """One struct per element of a JSON array of objects; null if ``text`` holds anything else.

    A bare object counts as an array of one.
    """
    return F.expr(_parse_objects(_as_array(text), fields, several=_is_array(text)))


def json_object_texts(text: str) -> Column:
    """The JSON text of each element that :func:`json_objects` finds, with all its fields."""
    return F.expr(f"from_json({_as_array(text)}, 'array<string>')")


def json_with_fields(text: str, **fields: Column) -> Column:
    """The JSON object in column ``text`` with ``fields`` at its end, and each of its keys once.

    The ``fields`` replace members of the same name, and of a repeated key the last value stays.
    """
    keys = F.concat(F.json_object_keys(text), F.lit(list(fields)))
    has_repeats = F.size(keys) > F.size(F.array_distinct(keys))
    others = F.when(has_repeats, F.expr(_drop_keys(text, fields))).otherwise(
        F.col(text)
    )
    added = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )

    def extended(whole: Column) -> Column:
        opened = F.rtrim(F.left(whole, F.length(whole) - 1), F.lit(" \t\r\n"))
        comma = F.when(opened.endswith("{"), "").otherwise(",")
        return F.concat(opened, comma, F.substr(added, F.lit(2)))

    # As an array of one, the object is searched for repeats only once.
    return F.transform(F.array(F.rtrim(others, F.lit(" \t\r\n"))), extended)[0]


def _drop_keys(text: str, names: Iterable[str]) -> str:
    """The object rebuilt from the last member with each key, except for the keys in ``names``."""

    def quoted(value: str) -> str:
        return f"btrim(to_json(array({value})), '[]')"

    unwanted = ", ".join(f"'{_STRING_MARKER}{name}'" for name in names)
    later_keys = "slice(members.key, at + 2, size(members))"
    stays = f"member.key NOT IN ({unwanted}) AND NOT array_contains({later_keys}, member.key)"
    is_string = f"startswith(member.value, '{_STRING_MARKER}')"
    value = f"IF({is_string}, {quoted('member.value')}, coalesce(member.value, 'null'))"
    written = (
        f"transform(filter(members, (member, at) -> {stays}),"
        f" member -> concat({quoted('member.key')}, ':', {value}))"
    )
    members = (
        f"map_entries(from_json({_mark_strings(f'`{text}`')}, 'map<string, string>'))"
    )
    rebuilt = _let(
        "members", members, f"concat('{{', array_join({written}, ','), '}}')"
    )
    return f"""regexp_replace({rebuilt}, r'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')"""


def _is_array(text: str) -> str:
    return f"`{text}` RLIKE r'{_ARRAY_START_PATTERN}'"


def _wrap_in_brackets(text: str) -> str:
    return f"concat('[', `{text}`, ']')"


def _as_array(text: str) -> str:
    return f"IF({_is_array(text)}, `{text}`, {_wrap_in_brackets(text)})"


def _mark_strings(text: str) -> str:
    return (
        f"""regexp_replace({text}, r'"{_STRING_TAIL_PATTERN}', '"{_STRING_MARKER}$1')"""
    )


def _let(name: str, value: str, result: str) -> str:
    """``result``, in which ``name`` stands for ``value`` without computing it again."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _parse_objects(array_text: str, fields: Fields, several: str) -> str:
    """Parse straight into the declared types, and as marked text only where that leaves doubt.

    Any value can be read as text, so the second way fails only if the payload is not JSON. It takes
    longer, and few payloads need it.
    """

    def structs(value_of: Callable[[str, str], str]) -> str:
        values = ", ".join(
            f"{value_of(name, kind)} AS `{name}`" for name, kind in fields.items()
        )
        return f"transform({_ITEMS_EXPR}, item -> struct({values}))"

    converted = structs(
        lambda name, kind: _cast_marked(f"item.`{_STRING_MARKER}{name}`", kind)
    )
    through_text = _parse(
        _mark_strings(array_text),
        {f"{_STRING_MARKER}{name}": "string" for name in fields},
        f"IF({_whole(several)}, {converted}, NULL)",
    )
    trusted = f"{_whole(several)} AND NOT exists({_ITEMS_EXPR}, item -> {_is_ambiguous(fields)})"
    typed = structs(lambda name, kind: f"item.`{name}`")
    return _parse(array_text, fields, f"IF({trusted}, {typed}, {through_text})")


def _parse(array_text: str, fields: Fields, result: str) -> str:
    """Evaluate ``result`` with ``parsed.items`` bound to the array between two sealed ones.

    The parser finds both seals in their places only if the array ends where the payload ends. The
    ``seal`` is the payload's own digest, so no payload can bring it along.
    """
    sealed = """'[{"_seal":"', seal, '"}]'"""
    envelope = (
        f"""concat('{{"items":[', {sealed}, ',', payload, ',', {sealed}, ']}}')"""
    )
    schema = f"items array<array<struct<{to_ddl({**fields, '_seal': 'string'})}>>>, refused string"
    parsed = _let(
        "parsed", f"from_json({envelope}, '{schema}', {_PARSER_OPTIONS})", result
    )
    return _let("payload", array_text, _let("seal", "sha2(payload, 256)", parsed))


def _whole(several: str) -> str:
    seals = " AND ".join(
        f"get(get(parsed.items, {at}), 0)._seal = seal" for at in (0, 2)
    )
    return (
        f"parsed.refused IS NULL AND {seals} AND (size({_ITEMS_EXPR}) = 1 OR {several})"
        f" AND forall({_ITEMS_EXPR}, item -> item IS NOT NULL)"
    )


def _is_ambiguous(fields: Fields) -> str:
    """Whether a string may have been another JSON type, or a double has overflowed."""
    strings = "".join(
        f", item.`{name}`" for name, kind in fields.items() if kind == "string"
    )
    doubles = ", ".join(
        f"item.`{name}`" for name, kind in fields.items() if kind == "double"
    )
    return (
        f"concat_ws('\\n', ''{strings}) RLIKE r'{_NON_STRING_LINE_PATTERN}'"
        f" OR arrays_overlap(array({doubles}), array(double('inf'), double('-inf'))) IS TRUE"
    )


def _cast_marked(text: str, kind: str) -> str:
    if kind == "string":
        return f"IF(startswith({text}, '{_STRING_MARKER}'), substr({text}, 2), NULL)"
    # Nothing but a number casts to a number: a string has its mark, and an overflow has quotes.
    number = f"try_cast({text} AS DOUBLE)"
    if kind == "double":
        return f"IF(abs({number}) < double('inf'), {number}, NULL)"
    whole = f"IF({number} % 1 = 0 AND abs({number}) < pow(2, 63), {number}, NULL)"
    return f"coalesce(try_cast({text} AS {kind}), try_cast({whole} AS {kind}))"
