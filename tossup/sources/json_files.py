"""Parsers for files containing a single JSON object, running entirely in the JVM.

Documents are parsed level by level against explicit schemas, so a malformed entry does not affect
the others and values have no size limit. Each file must fit in memory, or the job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.sources.landing import read_files
from tossup.sources.parsed import FILE, ROW, accepted_rows
from tossup.sources.schemas import PRICE_FIELDS, markets_type

# When Spark reads JSON values as strings, "0.5" is indistinguishable from the number 0.5. To tell
# them apart, every string, including keys, is prefixed with this marker before parsing.
_STRING_MARKER = "_"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'
_IDENTITY_SCHEMA = f"{_STRING_MARKER}id string, {_STRING_MARKER}name string"
_MARKET_SCHEMA = f"{_IDENTITY_SCHEMA}, {_STRING_MARKER}contracts array<string>"
_CONTRACT_SCHEMA = _IDENTITY_SCHEMA + "".join(
    f", {_STRING_MARKER}{field} string" for field in PRICE_FIELDS.values()
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


class MarketLayout:
    """Parse a UTF-8 JSON object with a ``markets`` array into one row per contract."""

    schema = (
        "market_pos int, contract_pos int, market_id bigint, market_name string, "
        "contract_id bigint, contract_name string, "
        + ", ".join(f"{name} double" for name in PRICE_FIELDS)
    )

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse files (an ID column and ``content``) into the `tossup.sources.parsed` format."""
        id_column = files.columns[0]
        market = _parse_object(F.col("entry"), _MARKET_SCHEMA)
        contracts = F.posexplode_outer(f"market.{_STRING_MARKER}contracts").alias(
            "contract_pos", "entry"
        )
        return (
            _explode_markets(files)
            .select(id_column, "_reason", "place", market.alias("market"))
            .select("*", *_identity_columns(F.col("market"), "market_"))
            .select("*", contracts)
            .filter("place = 0 OR startswith(entry, '{')")
            .withColumn("contract", _parse_object(F.col("entry"), _CONTRACT_SCHEMA))
            .select(*_parse_status_columns(id_column), *_contract_columns())
        )


class FieldsLayout(MarketLayout):
    """A `MarketLayout` that also emits a row per market and keeps all fields in ``extras``.

    Fields are stored as ``(name, value)`` string pairs. For duplicate keys, the last value is kept.
    """

    schema = f"{MarketLayout.schema}, extras array<struct<name: string, value: string>>"

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse files. Market rows have a null ``contract_pos`` and omit contracts from ``extras``."""
        id_column = files.columns[0]
        entry = F.col("entry")
        is_market = F.col("part") == 0
        contracts = F.coalesce(f"market.{_STRING_MARKER}contracts", F.array())
        fields = F.filter(
            _fields(F.col("fields")),
            lambda field: ~is_market | (field["name"] != "contracts"),
        )
        return (
            _explode_markets(files)
            .withColumn("market", _parse_object(entry, _MARKET_SCHEMA))
            .select(
                *[
                    id_column,
                    "_reason",
                    "place",
                    *_identity_columns(F.col("market"), "market_"),
                ],
                F.posexplode(F.concat(F.array(entry), contracts)).alias(
                    "part", "entry"
                ),
            )
            .filter("place = 0 OR startswith(entry, '{')")
            .withColumns(
                {
                    "contract_pos": F.when(~is_market, F.col("part") - 1),
                    "contract": _parse_object(
                        F.when(~is_market, entry), _CONTRACT_SCHEMA
                    ),
                    "fields": F.map_entries(
                        _parse_object(entry, "map<string, string>")
                    ),
                }
            )
            .select(
                *_parse_status_columns(id_column),
                *_contract_columns(),
                fields.alias("extras"),
            )
        )


class SnapshotLayout(MarketLayout):
    """Parse each market file into one row in the archive's nested schema. Non-objects become null."""

    schema = f"markets {markets_type()}"

    def parse(self, files: DataFrame) -> DataFrame:
        """Return a status row for every file and a data row for every accepted file."""

        def build_contract(parsed_contract: Column) -> Column:
            prices = (
                _parse_price(parsed_contract, field).alias(field)
                for field in PRICE_FIELDS.values()
            )
            return F.when(
                parsed_contract.isNotNull(),
                F.struct(*_identity_columns(parsed_contract), *prices),
            )

        def build_market(parsed_market: Column) -> Column:
            parsed_contracts = F.transform(
                parsed_market[f"{_STRING_MARKER}contracts"],
                lambda c: _parse_object(c, _CONTRACT_SCHEMA),
            )
            contracts = F.transform(parsed_contracts, build_contract).alias("contracts")
            return F.when(
                parsed_market.isNotNull(),
                F.struct(*_identity_columns(parsed_market), contracts),
            )

        markets = F.transform(
            F.transform("entries", lambda m: _parse_object(m, _MARKET_SCHEMA)),
            build_market,
        )
        positions = F.expr("explode(if(_reason IS NULL, array(0, 1), array(0)))")
        exploded_df = _parse_market_arrays(files).withColumn("place", positions)
        markets_column = F.when(F.col("place") > 0, markets).alias("markets")
        return exploded_df.select(
            *_parse_status_columns(files.columns[0]), markets_column
        )


def scan_json_feed(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the valid JSON documents at a path, including each row's source ``path``.

    With a ``schema``, such as ``"id bigint, tags array<string>"``, return one row per document.
    Otherwise, parse the files as market documents and return one row per contract.
    """
    files = read_files(spark, path)
    if schema is None:
        return accepted_rows(MarketLayout().parse(files))
    valid_df = _parse_documents(files, "unused string").filter("_reason IS NULL")
    return valid_df.select(
        "path", F.inline(F.array(F.from_json("text", schema, _STRICT_JSON_OPTIONS)))
    )


def _parse_documents(files: DataFrame, schema: str) -> DataFrame:
    """Add each file's ``text`` and its parsed ``document`` (with string markers) or error ``_reason``.

    Spark stops reading after the first JSON value. To detect trailing content, the text is wrapped
    in an array ending in a sentinel object, whose key has no marker and so cannot come from the file.
    """
    strip_bom_sql = "if(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content)"
    text = F.expr(f"try_validate_utf8(string({strip_bom_sql}))")
    marked_json = F.regexp_replace("text", _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped_json = F.concat(F.lit("["), marked_json, F.lit(',{"ended": true}]'))
    values = F.from_json(
        wrapped_json, f"array<struct<{schema}, ended boolean>>", _STRICT_JSON_OPTIONS
    )
    return (
        files.withColumn("text", text)
        .withColumn("values", values)
        .selectExpr(
            "*",
            "coalesce(size(values) = 2 AND get(values, 1).ended, false) AS is_whole",
            "if(is_whole, get(values, 0), NULL) AS document",
            """CASE WHEN text IS NULL THEN 'not UTF-8'
                    WHEN NOT is_whole THEN 'not one JSON object' END AS _reason""",
        )
    )


def _parse_market_arrays(files: DataFrame) -> DataFrame:
    """Return each file's markets as JSON strings in ``entries``, or its rejection ``_reason``."""
    markets = F.col(f"document.{_STRING_MARKER}markets")
    reason = F.coalesce("_reason", F.when(markets.isNull(), "no array of markets"))
    documents = _parse_documents(files, f"{_STRING_MARKER}markets array<string>")
    return documents.select(
        files.columns[0], reason.alias("_reason"), markets.alias("entries")
    )


def _explode_markets(files: DataFrame) -> DataFrame:
    """Explode markets into ``entry`` and a 1-based ``place``. Position 0 is the file status row."""
    entries = F.concat(F.array(F.lit(None)), F.coalesce("entries", F.array()))
    exploded_entries = F.posexplode_outer(entries).alias("place", "entry")
    return _parse_market_arrays(files).select(
        files.columns[0], "_reason", exploded_entries
    )


def _parse_status_columns(id_column: str) -> list[Column]:
    return [
        F.col(id_column),
        F.expr(f"if(place = 0, '{FILE}', '{ROW}') AS _kind"),
        F.col("_reason"),
        F.expr("CAST(NULL AS bigint) AS _record"),
        F.expr("CAST(NULL AS array<string>) AS _fields"),
    ]


def _contract_columns() -> list[Column]:
    contract = F.col("contract")
    prices = [
        _parse_price(contract, field).alias(name)
        for name, field in PRICE_FIELDS.items()
    ]
    market_columns = map(
        F.expr, ["place - 1 AS market_pos", "contract_pos", "market_id", "market_name"]
    )
    return [*market_columns, *_identity_columns(contract, "contract_"), *prices]


def _parse_object(entry: Column, schema: str) -> Column:
    return F.from_json(
        F.when(entry.startswith("{"), entry), schema, _STRICT_JSON_OPTIONS
    )


def _identity_columns(parsed_object: Column, prefix: str = "") -> list[Column]:
    object_id = parsed_object[f"{_STRING_MARKER}id"].try_cast("bigint")
    return [
        object_id.alias(f"{prefix}id"),
        _strip_string_markers(parsed_object[f"{_STRING_MARKER}name"]).alias(
            f"{prefix}name"
        ),
    ]


def _parse_price(contract: Column, field: str) -> Column:
    return contract[f"{_STRING_MARKER}{field}"].try_cast("double")


def _fields(entries: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(entries["key"], index + 2, F.size(entries)), entry["key"]
        )

    def to_field_struct(entry: Column) -> Column:
        name = _strip_string_markers(entry["key"])
        value = _strip_string_markers(entry["value"])
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(F.filter(entries, is_last_occurrence), to_field_struct)


def _strip_string_markers(value: Column) -> Column:
    """Remove the marker from a string, or from every string nested in any other JSON value."""
    as_json = F.regexp_replace(value, f'"{_STRING_MARKER}{_STRING_PATTERN[1:]}', '"$1')
    as_string = F.substr(value, F.lit(len(_STRING_MARKER) + 1))
    return F.when(value.startswith(_STRING_MARKER), as_string).otherwise(as_json)
