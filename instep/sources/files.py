"""Read previously written files with an explicit schema, without schema inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.filesystem import HadoopDirectory
from instep.formats import FileFormat
from instep.model import ColumnSpec, Table, TableSpec
from instep.operators.conform import restore_types

FOLDER = "_folder"


def read_files(
    spark: SparkSession, folder: str, spec: TableSpec, file_format: FileFormat
) -> Table:
    """Read all files under a folder recursively."""
    return restore_types(
        _scan(spark, folder, spec, file_format), spec, file_format.profile
    )


def read_folders(
    spark: SparkSession,
    root: str,
    spec: TableSpec,
    file_format: FileFormat,
    pattern: str = "",
) -> Table:
    """Read the subfolders that match a glob, adding each row's source folder as `_folder`."""
    root_dir = HadoopDirectory(spark, root)
    spec_with_folder = spec.with_only([*spec.columns, ColumnSpec(FOLDER)])
    if root_dir.last_name(pattern) is None:
        return Table.empty(spark, spec_with_folder)
    df = _scan(spark, f"{root}/{pattern}", spec, file_format)
    return restore_types(
        df.withColumn(FOLDER, _get_relative_folder(root_dir)),
        spec_with_folder,
        file_format.profile,
    )


def list_files(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Return the `_folder` of each data file in subfolders matching a glob, without opening files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(f"{root}/{pattern}").select(
        _get_relative_folder(HadoopDirectory(spark, root)).alias(FOLDER)
    )


def _scan(
    spark: SparkSession, path: str, spec: TableSpec, file_format: FileFormat
) -> DataFrame:
    reader = spark.read.format(file_format.name).schema(
        file_format.profile.stored_spec(spec).ddl
    )
    return reader.options(
        **file_format.read_options(), recursiveFileLookup="true"
    ).load(path)


def _get_relative_folder(root_dir: HadoopDirectory) -> Column:
    """Return the URL-decoded folder of the input file, relative to `root_dir`."""
    uri_path = F.regexp_extract("_metadata.file_path", r"\A[^:]+:(?://[^/]*)?(.*)/", 1)
    path = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    return F.url_decode(F.substr(path, F.lit(len(root_dir.absolute_path()) + 2)))
