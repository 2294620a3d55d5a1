"""Read input tables stored in one directory as ``<name>.parquet`` files or subdirectories.

The directory may also contain the archives as `DailyArchives`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.names import quoted
from tossup.operators.columns import require_columns
from tossup.operators.reshape import create_parameter_table
from tossup.session import run_together
from tossup.sources.daily_archives import SOURCE_FILE_COLUMN, DailyArchives
from tossup.sources.folders import is_folder
from tossup.sources.landing import list_dropped_files, with_file_ids
from tossup.sources.layouts import read_one_file_per_schema
from tossup.sources.schemas import PRICE_FIELDS, TABLES, markets_type
from tossup.spec import ContestSpec


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def find_drop_folder(spark: SparkSession, data_dir: str) -> str | None:
    """Return the ``feed_files`` folder if downloads are stored there rather than in a table."""
    folder = f"{data_dir}/feed_files"
    return folder if is_folder(spark, folder) else None


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with the schema of its files, so that missing columns can be detected.

    A feed's declared column is dropped if it is missing from any of the feed's files.
    """
    if (daily_archives := DailyArchives(spark, data_dir)).has(table_name):
        return daily_archives.read(table_name).drop(SOURCE_FILE_COLUMN)
    path = table_path(data_dir, table_name)
    df = (
        _read_odds_with_merged_schema(spark, path)
        if table_name == "odds_scrapes"
        else spark.read.parquet(path)
    )
    if table_name in TABLES and is_folder(spark, path):
        for file_df in read_one_file_per_schema(spark, path):
            df = df.drop(
                *set(TABLES[table_name]).difference(map(str.lower, file_df.columns))
            )
    return df


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_together(
        spark, lambda table_name: read_table(spark, data_dir, table_name), table_names
    )


def read_codes(spark: SparkSession, data_dir: str, spec: ContestSpec) -> DataFrame:
    """Return model B's contest codes from ``spec``, falling back to the ``contest_codes`` table."""
    if not spec.contest_codes:
        return read_table(spark, data_dir, "contest_codes")
    rows = [{"code": code, "contest": contest} for code, contest in spec.contest_codes]
    return create_parameter_table(spark, rows, "code string, contest string")


def read_snapshots(
    spark: SparkSession, data_dir: str, prices: Sequence[str]
) -> DataFrame:
    """Read market snapshots with only ``prices``, as Spark can't prune fields in nested arrays."""
    table_name = "market_snapshots"
    types = {**TABLES[table_name], "markets": markets_type(prices)}
    schema = ", ".join(f"{column} {dtype}" for column, dtype in types.items())
    if (daily_archives := DailyArchives(spark, data_dir)).has(table_name):
        return daily_archives.read(table_name, schema=schema)
    require_market_fields(spark, data_dir, prices)
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))


def require_market_fields(
    spark: SparkSession, data_dir: str, prices: Iterable[str]
) -> None:
    """Validate every file schema in the market archive with `require_market_schema`."""
    path = table_path(data_dir, "market_snapshots")
    is_single_file = not is_folder(spark, path)
    for file_df in (
        [spark.read.parquet(path)]
        if is_single_file
        else read_one_file_per_schema(spark, path)
    ):
        require_market_schema(file_df, prices)


def require_market_schema(file_df: DataFrame, prices: Iterable[str]) -> None:
    """Raise if a required field is missing; an explicit schema would silently read it as null."""
    require_columns(file_df, TABLES["market_snapshots"], "the market feed")
    markets = file_df.selectExpr("inline(markets)")
    require_columns(markets, ["id", "name", "contracts"], "a market of the market feed")
    required_fields = ["id", "name", *(PRICE_FIELDS[price] for price in prices)]
    require_columns(
        markets.selectExpr("inline(contracts)"),
        required_fields,
        "a contract of the market feed",
    )


def read_downloads(
    spark: SparkSession, data_dir: str, known_files: DataFrame | None = None
) -> DataFrame:
    """Read downloads from the drop folder, reusing ``known_files`` IDs, or else from the table."""
    if folder := find_drop_folder(spark, data_dir):
        return with_file_ids(list_dropped_files(spark, folder), known_files)
    downloads = read_table(spark, data_dir, "feed_files")
    return require_columns(downloads, TABLES["feed_files"], "the downloads")


def _read_odds_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read odds with a merged schema, positioning each column as in a file that contains it.

    Spark either uses one file's schema or appends new columns, where they aren't treated as venues.
    """
    base_df = spark.read.parquet(path)
    if not is_folder(spark, path):
        return base_df
    merged_df = spark.read.option("mergeSchema", True).parquet(path)
    column_order = list(base_df.columns)
    added_columns = [name for name in merged_df.columns if name not in column_order]
    if not added_columns:
        return base_df
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    sample_paths = merged_df.agg(
        *(F.min(F.when(F.isnotnull(quoted(name)), file_path)) for name in added_columns)
    )
    for sample_path in sorted(set(sample_paths.first()) - {None}):
        position = 0
        for name in spark.read.parquet(sample_path).columns:
            lowercase_names = [column.lower() for column in column_order]
            if name.lower() in lowercase_names:
                position = lowercase_names.index(name.lower())
            else:
                column_order.insert(position, name)
            position += 1
    return merged_df.select(*map(quoted, column_order))
