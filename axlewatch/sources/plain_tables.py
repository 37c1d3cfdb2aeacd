"""Read plain Parquet tables at arbitrary paths, written by this library or by external tools."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from axlewatch.functions.rows import quote_identifier
from axlewatch.sources.files import Folder, escape_glob_path
from axlewatch.sources.tables import MissingTableError


def read_plain_table(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read all columns of a Parquet file or folder, converting NaN to null.

    Other tools encode missing values as NaN, which Spark treats as greater than any threshold.
    Raises :class:`MissingTableError` if the table does not exist, and ``ValueError`` if any of
    ``required_columns`` is missing.
    """
    if not Folder(spark, path).has("."):
        raise MissingTableError(f"there is no table at {path}")
    try:
        df = spark.read.parquet(escape_glob_path(path))
    except AnalysisException as error:
        raise MissingTableError(f"there is no Parquet table at {path}") from error
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise ValueError(f"the table at {path} lacks {', '.join(missing_columns)}")
    columns = (
        (quote_identifier(name), dtype in ("float", "double"))
        for name, dtype in df.dtypes
    )
    return df.selectExpr(
        *(
            f"IF(isnan({c}), NULL, {c}) AS {c}" if is_float else c
            for c, is_float in columns
        )
    )


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null double column for each of ``names`` that is missing from ``df``."""
    null_columns = (
        lit(None).cast("double").alias(name) for name in names if name not in df.columns
    )
    return df.select("*", *null_columns)


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if the paths are equal or one is nested inside the other."""
    input_uri, output_uri = (
        f"{Folder(spark, path).uri().rstrip('/')}/"
        for path in (input_path, output_path)
    )
    if input_uri.startswith(output_uri) or output_uri.startswith(input_uri):
        raise ValueError(
            f"writing to {output_path} would change the input {input_path}"
        )
