"""Strict parsing and type-aware access for JSON with an unknown schema."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.binding import let
from postlens.functions.json_text import may_exceed_parser_limits, fit_to_parser_limits
from postlens.functions.text import ascii_lower, non_empty, replace_each

# Matches an unpaired surrogate escape; group 1 captures escaped backslashes and valid pairs to preserve them.
_LONE_SURROGATE = (
    r"(\\\\|\\u(?i:d[89ab])..\\u(?i:d[c-f])..)|\\u(?i:d[89a-f])\p{XDigit}{2}"
)
_EMPTY_VALUE_PATTERN = r"\A(?:|0|-?0\.0|false|\[\]|\{\})\z"


def parse_document(text: Column) -> Column:
    """Parse text into a document for ``Json.root``; return null unless it is exactly one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array with its own hash as a sentinel second element. The parser finds the
    sentinel at that index only if the value spans the entire text.

    If parsing fails and the text may exceed the parser's depth or length limits, it is rewritten with
    ``fit_to_parser_limits`` and parsed again, so one oversized member does not invalidate the document.
    """
    # Spark stores lone surrogates as "?" and later raises an error if that produces duplicate keys.
    may_have_surrogates = text.contains("\\ud") | text.contains("\\uD")
    cleaned = F.when(
        may_have_surrogates, F.regexp_replace(text, _LONE_SURROGATE, "$1")
    ).otherwise(text)
    sentinel = F.xxhash64(text)
    wrapped = F.coalesce(
        F.try_parse_json(
            F.concat(
                F.lit("["), cleaned, F.lit(","), sentinel.cast("string"), F.lit("]")
            )
        ),
        F.when(
            may_exceed_parser_limits(text),
            F.try_parse_json(fit_to_parser_limits(cleaned, sentinel)),
        ),
    )
    return let(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel, parsed
        ),
    )


def was_oversized(document: Column) -> Column:
    """Check whether a ``parse_document`` result came from valid JSON that exceeded Spark's parser limits."""
    return _get_overflow(document).is_object()


def _get_overflow(document: Column) -> "Json":
    return Json(document)[2]


@dataclass(frozen=True)
class Json:
    """A path into a variant column, such as ``Json.root(document)["author"][0]["name"]``.

    Indexing only extends the path, so nothing is copied until a value is read. Accessors never
    fail: they return null for a missing path or a type mismatch.
    """

    variant: Column
    path: str = "$"

    @classmethod
    def root(cls, document: Column) -> "Json":
        """Return the root value of a ``parse_document`` result."""
        return cls(document)[0]

    def __getitem__(self, step: str | int) -> "Json":
        return Json(self.variant, f"{self.path}[{step!r}]")

    def _read_as(self, spark_type: str) -> Column:
        return F.try_variant_get(self.variant, self.path, spark_type)

    def value(self) -> Column:
        """Return the value as a variant. JSON null is preserved; only a missing path returns SQL null."""
        return self._read_as("variant")

    def text(self) -> Column:
        """Return a string as is, or any other value as compact JSON with sorted keys and no trailing zeros."""
        return self._read_as("string")

    def string(self) -> Column:
        """Return the value if it is a string, the only JSON type that Spark casts to binary."""
        return self._read_as("binary").cast("string")

    def integer(self) -> Column:
        """Return the value if it is an integer literal that fits in 64 bits."""
        return F.when(
            F.schema_of_variant(self.value()) == "BIGINT", self._read_as("bigint")
        )

    def truncated(self) -> Column:
        """Return the value truncated toward zero if it is a number that fits in 64 bits."""
        return F.when(self.is_number(), self._read_as("bigint"))

    def items(self) -> Column:
        """Return an array's elements as variants."""
        return self._read_as("array<variant>")

    def members(self) -> Column:
        """Return an object's members as a map of keys to variants."""
        return self._read_as("map<string,variant>")

    def length(self) -> Column:
        """Return the number of elements in an array."""
        return F.array_size(self._read_as("array<struct<>>"))

    def one_or_many(self) -> Column:
        """Return an array's elements, an object wrapped in an array, or an empty array for anything else."""
        return F.coalesce(
            self.items(), F.when(self.is_object(), F.array(self.value())), F.array()
        )

    def is_object(self) -> Column:
        return F.isnotnull(self._read_as("struct<>"))

    def is_array(self) -> Column:
        return F.isnotnull(self.length())

    def is_string(self) -> Column:
        return F.isnotnull(self._read_as("binary"))

    def is_number(self) -> Column:
        return ~self.is_string() & self.text().rlike("^-?([0-9]|Infinity)")

    def kind(self) -> Column:
        """Return the JSON type name: object, array, string, number, boolean or null."""
        return (
            F.when(self.is_string(), "string")
            .when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .when(F.isnull(self.text()), "null")
            .when(self.text().isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def is_filled(self) -> Column:
        """Check whether the value is present and non-empty; null, "", 0, false, [] and {} count as empty."""
        size = F.coalesce(
            F.length(self._read_as("binary")),
            F.array_size(F.map_keys(self._read_as("map<string,struct<>>"))),
            self.length(),
        )
        return F.coalesce(size > 0, self._read_as("boolean"), F.lit(False))


def first_non_empty(*nodes: Json) -> Column:
    """Return the first non-empty value as a variant, or null."""
    return F.coalesce(*(F.when(node.is_filled(), node.value()) for node in nodes))


def first_non_empty_text(*nodes: Json) -> Column:
    """Return the first non-empty value as text, or null."""

    def get_non_empty_text(node: Json) -> Column:
        text = node.text()
        return F.when(
            text.rlike(_EMPTY_VALUE_PATTERN), non_empty(node.string())
        ).otherwise(text)

    return F.coalesce(*map(get_non_empty_text, nodes))


def to_json_array(strings: Column) -> Column:
    """Serialize a string array as JSON for a CSV cell, such as ``["a", "é", null]``."""

    def lowercase_unicode_escape(token: Column) -> Column:
        return F.when(token.startswith("\\u"), ascii_lower(token)).otherwise(token)

    spaced = F.regexp_replace(
        F.to_json(strings), r'\G(\[?(?:"(?:[^"\\]++|\\.)*+"|null)),', "$1, "
    )
    tokens = F.regexp_extract_all(spaced, F.lit(r"(\\u....|\\.|[^\\]+)"))
    return F.array_join(F.transform(tokens, lowercase_unicode_escape), "")


def flatten_json(root: Json, raw_json: Column) -> Column:
    """Return the ``json_path`` and ``kind`` of every value under the document ``root`` parsed from ``raw_json``.

    Traversal is breadth-first, with the number of opening brackets as an upper bound on the depth.
    Overflow references in oversized documents are resolved during traversal, so there is no depth limit.
    """

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("json_path"),
            Json(value).kind().alias("kind"),
            value.alias("value"),
        )

    def visit_level(nodes: Column, visited: Column) -> Column:
        containers = F.filter(nodes, lambda node: node["kind"].isin("object", "array"))
        entries = F.transform(nodes, lambda node: node.dropFields("value"))
        return F.struct(
            containers.alias("unopened"), F.concat(visited, entries).alias("seen")
        )

    def traverse(overflow: Column) -> Column:
        def resolve_refs(values: Column) -> Column:
            return F.transform(
                values, lambda value: F.coalesce(overflow[Json(value).text()], value)
            )

        def get_children(parent: Column) -> Column:
            path = parent["json_path"]
            container = Json(parent["value"])

            def make_member_node(key: Column, value: Column) -> Column:
                return make_node(
                    F.concat(
                        path, F.lit("."), F.coalesce(Json(overflow[key]).string(), key)
                    ),
                    value,
                )

            members = F.zip_with(
                F.map_keys(container.members()),
                resolve_refs(F.map_values(container.members())),
                make_member_node,
            )
            items = F.transform(
                resolve_refs(container.items()),
                lambda item: make_node(F.concat(path, F.lit("[]")), item),
            )
            return F.when(parent["kind"] == "object", members).otherwise(items)

        def descend(state: Column, _: Column) -> Column:
            next_state = let(
                F.flatten(F.transform(state["unopened"], get_children)),
                lambda nodes: visit_level(nodes, state["seen"]),
            )
            return F.when(F.size(state["unopened"]) > 0, next_state).otherwise(state)

        bracket_count = F.octet_length(raw_json) - F.octet_length(
            replace_each(raw_json, ("{", ""), ("[", ""))
        )
        empty_entries = F.array().cast("array<struct<json_path:string,kind:string>>")
        initial_state = F.struct(
            F.array(make_node(F.lit("$"), root.value())).alias("unopened"),
            empty_entries.alias("seen"),
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), bracket_count), initial_state, descend
        )["seen"]

    return let(_get_overflow(root.variant).members(), traverse)
