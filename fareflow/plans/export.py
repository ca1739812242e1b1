"""CSV export of reports for BI tools.

Each report becomes one headed CSV file in its own folder, columns in report
order, rows in report order. Timestamps are written as
``yyyy-MM-dd HH:mm:ss``; doubles as plain digits without exponent; text is
written exactly (surrounding spaces kept, 'N/A' stays text) and NULL is an
empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain-digit pattern for doubles: at least one decimal, up to ten.
PLAIN_DOUBLE = "0.0#########"


def csv_ready(df: DataFrame) -> DataFrame:
    """Doubles formatted as plain digits; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.expr(f"format_number(`{f.name}`, '{PLAIN_DOUBLE}')").alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a single headed CSV file under the new folder ``path``.

    Reports are small aggregates; one partition keeps their order in one file.
    """
    (
        csv_ready(df)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        # Quotes inside text are doubled, as spreadsheets and BI tools expect.
        .option("escape", '"')
        .csv(path)
    )


def read_back_counts(
    spark: SparkSession, paths: dict[str, str], columns: dict[str, list[str]] | None = None
) -> DataFrame:
    """Rows per exported report, read back from the written files.

    With the reports' ``columns`` known, the files are read with that header
    as an all-text schema, which spares one schema-reading job per file.
    """
    names = spark.createDataFrame([(n,) for n in paths], "report_name string")
    known = columns or {}

    def _read(name: str, path: str) -> DataFrame:
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        if name in known:
            reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in known[name]]))
        return reader.csv(path).select(F.lit(name).alias("report_name"))

    parts = [_read(n, p) for n, p in paths.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("report_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "report_name", "left").select(
        "report_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )
