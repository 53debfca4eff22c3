"""Strict parsing and exact serialization of JSON arrays of flat objects."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_extract,
    struct,
    to_json,
)

from sunledger.functions.binding import let

# Maps each key of a JSON object to its Spark type: BIGINT, DOUBLE or STRING.
Fields = Mapping[str, str]

# Conservative fast-path regex for each type. Any matching token is guaranteed to be valid.
_COMPACT_VALUE_PATTERNS = {
    "BIGINT": r"[1-9]\d{0,17}+",
    "DOUBLE": r"-?+(?:0|[1-9]\d{0,30}+)\.\d{1,30}+",
    "STRING": r'"[^"\\\x00-\x1f]*+"',
}

# SQL predicate that validates a parsed value of each type.
_VALUE_CHECK_SQL = {
    "BIGINT": "{kind} = 'BIGINT'",
    "DOUBLE": "({kind} = 'VOID' OR {kind} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    " AND abs({value}) < double('infinity'))",
    "STRING": "{kind} = 'STRING'",
}

# Matches a JSON string with an optional trailing colon, or the text up to the next string.
_JSON_SEGMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+(?:"(?:\s*+:)?+)?+|[^"]++'


def parse_array_element(col_name: str, schemas: Sequence[Fields], index: int) -> Column:
    """Parse one object of the JSON array in `col_name` into a struct, or null if it is invalid.

    The text must be strict JSON, and the object must have every key of `schemas[index]` exactly
    once: an integer for BIGINT, a string for STRING, a finite number or an explicit null for
    DOUBLE. Key order, whitespace, extra keys (even duplicates) and other elements are ignored.

    `from_json` alone is too lenient: it ignores trailing text, coerces numbers to strings and
    cannot distinguish a missing key from a null. It is only the fast path for input that matches
    `schemas` exactly, which covers nearly all rows. The rest fall back to VARIANT validation,
    which is several times slower.
    """
    fields = schemas[index]
    ddl = ", ".join(f"{key} {dtype}" for key, dtype in fields.items())
    matched = regexp_extract(col_name, _compact_json_pattern(schemas), index + 1)
    return coalesce(
        from_json(matched, ddl), _parse_validated_element(col_name, fields, index)
    )


def raw_object(tokens: Mapping[str, Column]) -> Column:
    """Build a compact JSON object with `tokens` as verbatim values. Nulls become JSON null."""
    parts = []
    for key, token in tokens.items():
        prefix = "," if parts else "{"
        parts += [lit(f'{prefix}"{key}":'), coalesce(token, lit("null"))]
    return concat(*parts, lit("}"))


def string_object(col_names: Sequence[str]) -> Column:
    """Serialize string columns as a compact, minimally escaped JSON object, keeping null fields."""
    return to_json(struct(*col_names), {"ignoreNullFields": "false"})


def raw_array(*elements: Column) -> Column:
    """Build a compact JSON array from already serialized elements."""
    return concat(lit("["), concat_ws(",", *elements), lit("]"))


def _compact_json_pattern(schemas: Sequence[Fields]) -> str:
    """Build a regex for compact JSON matching `schemas`, with one capture group per object."""
    objects = (
        ",".join(
            f'"{key}":{_COMPACT_VALUE_PATTERNS[dtype]}' for key, dtype in fields.items()
        )
        for fields in schemas
    )
    return r"\A\[" + ",".join(rf"(\{{{members}\}})" for members in objects) + r"\]\z"


def _parse_validated_element(col_name: str, fields: Fields, index: int) -> Column:
    col_sql = f"`{col_name}`"
    # VARIANT rejects duplicate keys, so prefix each key with an index and a colon.
    indexed = f"""array_join(transform(
        regexp_extract_all({col_sql}, r'{_JSON_SEGMENT_PATTERN}', 0),
        (part, i) -> if(part LIKE '"%:', concat('"', i, ':', substring(part, 2)), part)), '')"""
    # The parser stops after the first value. To detect trailing content, wrap the text in an
    # array and check that its MD5 hash comes back as the second element.
    checks = [f"try_variant_get(document, '$[1]', 'STRING') = md5({col_sql})"]
    struct_args = []
    for field_index, (key, dtype) in enumerate(fields.items()):
        value = f"try_variant_get(found[{field_index}], '$', '{dtype}')"
        actual_type = f"schema_of_variant(found[{field_index}])"
        checks.append(_VALUE_CHECK_SQL[dtype].format(kind=actual_type, value=value))
        struct_args.append(f"'{key}', {value}")
    unique_value = let(
        "if(size(named) = 1, named[0].value, NULL)",
        named="filter(members, member -> member.name = wanted)",
    )
    return expr(
        let(
            f"CASE WHEN {' AND '.join(checks)} THEN named_struct({', '.join(struct_args)}) END",
            document=f"""try_parse_json(concat('[', {indexed}, ',"', md5({col_sql}), '"]'))""",
            members=f"""transform(
                map_entries(try_variant_get(document, '$[0][{index}]', 'MAP<STRING, VARIANT>')),
                entry -> named_struct('name', substring(entry.key, instr(entry.key, ':') + 1),
                                      'value', entry.value))""",
            found=f"transform(array({', '.join(map(repr, fields))}), wanted -> {unique_value})",
        )
    )
