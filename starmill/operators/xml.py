"""Shred XML columns into typed columns and rows, with one ``from_xml`` call per document."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_xml,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    when,
)

from starmill.functions.parsing import safe_cast_sql
from starmill.schema import quoted

_VALUE_TAG = "#text"
_CORRUPT_RECORD_COLUMN = "#malformed"
_FIRST_ELEMENT_SUFFIX = "[1]"
_PARSER_OPTIONS = {
    "ignoreNamespace": "true",
    "attributePrefix": "@",
    "valueTag": _VALUE_TAG,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_PI_OR_COMMENT = r"<\?.*?\?>|<!--.*?-->"
_IGNORABLE_MARKUP = rf"(?:\s++|{_PI_OR_COMMENT})*+"
_DOCTYPE = rf"""<!DOCTYPE(?:[^>\["']++|{_QUOTED}|\[(?:{_PI_OR_COMMENT}|{_QUOTED}|[^\]])*+\])*+>"""
_PROLOG = rf"(?s)\A\uFEFF?({_IGNORABLE_MARKUP})(?:{_DOCTYPE}{_IGNORABLE_MARKUP})?+"
_ROOT_WITH_CONTENT = rf"{_PROLOG}<([^\s/>!]++)(.*)</\2\s*>{_IGNORABLE_MARKUP}\z"
_EMPTY_ROOT = rf"""{_PROLOG}(<(?:[^<>"'/]++|{_QUOTED})++/>){_IGNORABLE_MARKUP}\z"""
_CDATA = r"!\[CDATA\[.*?\]\]>"


@dataclass(frozen=True)
class XmlField:
    """An output column holding the first non-blank text directly at ``path``, trimmed.

    A path is a ``/``-separated list of local element names. ``Name[1]`` selects only the first matching
    element, a trailing ``@Name`` selects an attribute, and an empty path selects the element's own text.
    Text is truncated to ``max_length``. Values that are missing or cannot be cast to ``type`` are null.
    """

    name: str
    path: str
    type: str = "string"
    max_length: int | None = None

    @property
    def steps(self) -> list[str]:
        steps = [step for step in self.path.split("/") if step]
        return steps if steps and steps[-1].startswith("@") else [*steps, _VALUE_TAG]


@dataclass(frozen=True)
class XmlRows:
    """A repeated ``element`` to explode into rows, with a 1-based ``position`` and field paths relative to it."""

    element: str
    position: str
    fields: Sequence[XmlField]


def shred_xml(
    df: DataFrame, xml_col: str, fields: Sequence[XmlField], *nested_levels: XmlRows
) -> DataFrame:
    """Replace the XML column ``xml_col`` with ``fields``, whose paths are relative to the root element.

    Each of ``nested_levels`` explodes the children of the previous level; the position columns precede
    all field columns. Namespace prefixes and DOCTYPE declarations are ignored, and names are
    case-sensitive. A null or malformed document yields null fields and no nested rows.
    """
    passthrough_cols = [quoted(column) for column in df.columns if column != xml_col]
    df = df.select(
        *passthrough_cols,
        _parse_xml(col(xml_col), fields, nested_levels).alias("_node"),
    )
    df = df.selectExpr(
        *passthrough_cols,
        f"if(_node.{quoted(_CORRUPT_RECORD_COLUMN)} IS NULL, _node, NULL) AS _node",
    )
    df = df.selectExpr("*", *map(_extract_text_sql, fields))
    for level in nested_levels:
        # With a non-outer explode, Spark would infer a filter that parses each document again.
        explode_expr = posexplode_outer(col("_node")[level.element]).alias(
            "_index", "_entry"
        )
        df = df.select("*", explode_expr).where("_index IS NOT NULL")
        df = df.withColumns({level.position: col("_index") + 1, "_node": col("_entry")})
        df = df.drop("_index", "_entry").selectExpr(
            "*", *map(_extract_text_sql, level.fields)
        )
    all_fields = [
        *fields,
        *(field for level in nested_levels for field in level.fields),
    ]
    position_cols = [quoted(level.position) for level in nested_levels]
    return df.selectExpr(
        *passthrough_cols, *position_cols, *map(_cast_field_sql, all_fields)
    )


def _parse_xml(
    document: Column, fields: Sequence[XmlField], nested_levels: Sequence[XmlRows]
) -> Column:
    """Parse the document with a schema pruned to the elements that the fields reference."""
    paths, level_path = [field.steps for field in fields], []
    for level in nested_levels:
        level_path = [*level_path, level.element]
        paths += [level_path + field.steps for field in level.fields] or [
            [*level_path, _VALUE_TAG]
        ]
    schema = ", ".join(
        [*_build_struct_fields_ddl(paths), f"{quoted(_CORRUPT_RECORD_COLUMN)} string"]
    )
    names = {
        step.removesuffix(_FIRST_ELEMENT_SUFFIX) for path in paths for step in path
    } - {_VALUE_TAG}
    return from_xml(
        _rename_case_collisions(_enforce_single_root(document), names),
        schema,
        _PARSER_OPTIONS,
    )


def _enforce_single_root(document: Column) -> Column:
    """Strip the byte-order mark and DOCTYPE, and make parsing fail if any content follows the root element.

    Spark stops reading when the root element closes. Renaming the first and last tags turns a root
    that closes early into a tag mismatch.
    """
    renamed = regexp_replace(
        document, rf"{_ROOT_WITH_CONTENT}|\A.*", "$1<whole.document$3</whole.document>"
    )
    return when(
        document.rlike(_EMPTY_ROOT), regexp_extract(document, _EMPTY_ROOT, 2)
    ).otherwise(renamed)


def _rename_case_collisions(document: Column, names: set[str]) -> Column:
    """Double each name that differs from one of ``names`` only in case, since Spark matches case-insensitively."""

    def build_case_variant_pattern(target_names: Iterable[str], terminator: str) -> str:
        alternatives = "|".join(map(re.escape, sorted(target_names)))
        return (
            rf"(?!(?:{alternatives}){terminator})((?iu:{alternatives}))(?={terminator})"
        )

    namespace_prefix = r"(?:[^\s<>/:=]++:)?+"
    attribute_value = rf"\s*=\s*{_QUOTED}"
    element_pattern = build_case_variant_pattern(
        (name for name in names if not name.startswith("@")), r"[\s/>]"
    )
    document = regexp_replace(
        document,
        rf"(?s)<(?:({_CDATA})|(/?+{namespace_prefix}){element_pattern})",
        "<$1$2$3$3",
    )
    if attribute_names := [name[1:] for name in names if name.startswith("@")]:
        tag_context = rf"(?:<[^\s<>/!?]++|\G(?!\A){attribute_value})(?:\s++[^\s<>=]++{attribute_value})*?\s++{namespace_prefix}"
        attribute_pattern = (
            rf"(?s)(<{_CDATA})|({tag_context})"
            + build_case_variant_pattern(attribute_names, r"\s*=")
        )
        document = regexp_replace(document, attribute_pattern, "$1$2$3$3")
    return document


def _build_struct_fields_ddl(paths: Sequence[Sequence[str]]) -> list[str]:
    """Build the struct field DDL for ``paths``. Elements and text nodes are arrays because they may repeat."""
    subpaths_by_name: dict[str, list[Sequence[str]]] = {}
    for step, *subpath in paths:
        subpaths_by_name.setdefault(
            step.removesuffix(_FIRST_ELEMENT_SUFFIX), []
        ).append(subpath)
    struct_fields = []
    for name, subpaths in subpaths_by_name.items():
        if name == _VALUE_TAG:
            data_type = "array<string>"
        elif name.startswith("@"):
            data_type = "string"
        else:
            data_type = (
                f"array<struct<{', '.join(_build_struct_fields_ddl(subpaths))}>>"
            )
        struct_fields.append(f"{quoted(name)} {data_type}")
    return struct_fields


def _extract_text_sql(field: XmlField) -> str:
    matches_sql = None
    for step in field.steps:
        struct_field = quoted(step.removesuffix(_FIRST_ELEMENT_SUFFIX))
        if step.startswith("@"):
            matches_sql = (
                f"array_compact({matches_sql}.{struct_field})"
                if matches_sql
                else f"array(_node.{struct_field})"
            )
        else:
            matches_sql = (
                f"flatten(array_compact({matches_sql}.{struct_field}))"
                if matches_sql
                else f"_node.{struct_field}"
            )
        if step.endswith(_FIRST_ELEMENT_SUFFIX):
            matches_sql = f"slice({matches_sql}, 1, 1)"
    return f"get({matches_sql}, 0) AS {quoted(field.name)}"


def _cast_field_sql(field: XmlField) -> str:
    name = quoted(field.name)
    text_sql = f"left({name}, {field.max_length})" if field.max_length else name
    return f"{safe_cast_sql(text_sql, field.type)} AS {name}"
