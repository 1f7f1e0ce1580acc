"""Strictly typed access to JSON values stored as variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postingmill.functions.evaluation import let

JSON_OBJECT_TYPE = "map<string, variant>"

# Spark's parsers stop after the first complete value and ignore trailing content. To detect it,
# the input is wrapped in an envelope ending with this sentinel, which is parsed at the expected
# position only if the input was exactly one value.
_END_SENTINEL = "end_of_text_5f0c9e7a"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Maps the first three letters of a schema_of_variant type name to its JSON type.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object'
)"""


def parse_value(text: Column) -> Column:
    """Parse exactly one JSON value into a variant; return null for any other input."""
    envelope = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return let(
        envelope,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            F.try_variant_get(parsed, "$[0]", "variant"),
        ),
    )


def parse_object_array(text: Column, element_type: str) -> Column:
    """Parse exactly one JSON array of objects; return null for any other input."""
    envelope = F.concat(
        F.lit('{"arrays":['), text, F.lit(f'],"{_END_SENTINEL}":true}}')
    )
    schema = (
        f"arrays array<array<{element_type}>>, {_END_SENTINEL} boolean, corrupt string"
    )
    # Input that closes the envelope's array early and opens another would inject an extra key.
    has_no_extra_keys = F.size(F.json_object_keys(envelope)) == 2

    def extract_array(parsed: Column) -> Column:
        elements = F.get(parsed["arrays"], 0)
        is_valid = (
            parsed["corrupt"].isNull()
            & parsed[_END_SENTINEL]
            & (F.size(parsed["arrays"]) == 1)
        )
        return F.when(
            is_valid & F.forall(elements, F.isnotnull) & has_no_extra_keys, elements
        )

    return let(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_array)


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array' or 'object'; null if null or missing."""
    return F.try_element_at(
        F.expr(_JSON_TYPES), F.substring(F.schema_of_variant(value), 1, 3)
    )


def is_filled(value: Column) -> Column:
    """Check that a value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Return the value if it is a JSON string, else null. A plain cast would coerce 7 to '7'."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_value(value: Column, data_type: str) -> Column:
    """Cast a JSON number to ``data_type`` if it fits, else return null. Decimals round half up."""
    return F.when(
        json_type(value) == "number", F.try_variant_get(value, "$", data_type)
    )


def leaves(record: Column) -> Column:
    """Recursively flatten a ``JSON_OBJECT_TYPE`` into an array of (key, value) with dotted keys.

    Arrays are not flattened, and empty objects are dropped.
    """
    return let(
        F.flatten(F.transform(F.map_entries(record), _flatten_member)),
        _deduplicate_keys,
    )


def _flatten_one_level(member: Column) -> Column:
    children = F.transform(
        F.map_entries(member["value"].try_cast(JSON_OBJECT_TYPE)),
        lambda child: child.withField(
            "key", F.concat_ws(".", member["key"], child["key"])
        ),
    )
    return F.coalesce(children, F.array(member))


def _flatten_state(found: Column) -> Column:
    has_nested = F.exists(
        found, lambda member: member["value"].try_cast(JSON_OBJECT_TYPE).isNotNull()
    )
    return F.struct(found.alias("found"), has_nested.alias("nested"))


def _flatten_member(member: Column) -> Column:
    def flatten_next_level(state: Column, _brace: Column) -> Column:
        next_level = F.flatten(F.transform(state["found"], _flatten_one_level))
        return F.when(state["nested"], let(next_level, _flatten_state)).otherwise(state)

    # The number of opening braces is an upper bound on the nesting depth.
    braces = F.regexp_extract_all(F.to_json(member["value"]), F.lit("[{]"), 0)
    flattened = F.aggregate(
        braces, _flatten_state(F.array(member)), flatten_next_level
    )["found"]
    return F.when(
        member["value"].try_cast(JSON_OBJECT_TYPE).isNull(), F.array(member)
    ).otherwise(flattened)


def _deduplicate_keys(members: Column) -> Column:
    """Keep the last value when dotted keys collide, as in {"a.b": 1, "a": {"b": 2}}."""
    keys = members["key"]
    last_occurrences = F.filter(
        members,
        lambda member, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), member["key"]
        ),
    )
    all_distinct = F.size(F.array_distinct(keys)) == F.size(members)
    return F.when(all_distinct, members).otherwise(last_occurrences)
