"""Typed loading of landed CSV files, with every rejected line kept and explained.

Input is a table of physical lines, ``(file_path, line_no, line, landed_at)``:
either the landing log itself or :func:`lines_from_files` over a folder of
CSV files. Each file's header (line 1) names its columns, so files with
reordered, added or missing columns load by name into the declared schema.
Parsing uses JVM-side expressions only (regex field split, header lookup by
position, try-casts), so it stays in generated code and scales with the
number of lines; the only shuffle joins each line to its file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlake.functions.rows import least_row_per_key
from supportlake.functions.text import strict_date
from supportlake.schemas import REQUIRED, TABLE_COLUMNS

KINDS = ["orders", "customers", "products"]

# One CSV field after its separating comma (lines get a leading comma, so every
# field, even an empty first one, is matched with its separator): a double-quoted
# field (doubled quotes inside) that ends the field, or a run of non-comma characters.
FIELD_PATTERN = ',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'

INT_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[0-9]+(\\.[0-9]{0,2})?$"
DOUBLE_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?$"


def kind_of(path: Column) -> Column:
    """Table kind: the folder orders, customers or products below ``landing``, however deep the file lies in it."""
    return F.regexp_extract(path, f"/landing/({'|'.join(KINDS)})/", 1)


def lines_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of the CSV files below ``folder`` as ``(file_path, line_no, line, landed_at)``.

    Large files are read in several pieces, each by a task of its own. A line's
    number is its place in the piece plus the lines of all pieces before it.
    ``landed_at`` is the file's modification time.
    """
    rows = (spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("piece"),
                    F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("line")))
    before = Window.partitionBy("file_path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("file_path", "piece").agg(F.count("*").alias("n"))
              .select("file_path", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    in_piece = F.row_number().over(Window.partitionBy("file_path", "piece").orderBy("read"))
    return (rows.withColumn("read", F.monotonically_increasing_id()).withColumn("place", in_piece)
            .join(starts, ["file_path", "piece"])
            .select("file_path", (F.col("start") + F.col("place")).cast("int").alias("line_no"), "line", "landed_at"))


def explode_lines(files: DataFrame) -> DataFrame:
    """Split whole-file rows ``(file_path, landed_at, value)`` into numbered lines."""
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    return (files.select("file_path", "landed_at",
                         F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "landed_at"))


def split_fields(text: Column) -> Column:
    """CSV fields of one line: outer quotes removed, doubled quotes undone, empty fields NULL."""
    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith(F.lit('"')) & f.endswith(F.lit('"'))
        inner = F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), unquote)


def header_names(line: Column) -> Column:
    """Column names of a header line: byte-order mark and trailing CR dropped, split on commas."""
    clean = F.regexp_replace(F.regexp_replace(line, "\r\\z", ""), "^\ufeff", "")
    return F.split(clean, ",", -1)


def _check(value: Column, dtype: T.DataType) -> tuple[Column, str | None]:
    """(typed value, name of the reason raised when a present value fails its rule)."""
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(INT_PATTERN), value.try_cast("int")), "bad_int"
    if isinstance(dtype, T.DecimalType):
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(dtype)), "bad_decimal"
    if isinstance(dtype, T.DoubleType):
        return F.when(value.rlike(DOUBLE_PATTERN), value.try_cast("double")), "bad_double"
    if isinstance(dtype, T.DateType):
        return strict_date(value), "bad_date"
    return value, None


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Parse the data lines of one kind's files.

    Returns one row per non-blank data line with the typed columns,
    ``file_path``, ``line_no``, ``landed_at``, ``raw`` (the line without its
    trailing CR), ``reasons`` (sorted distinct; empty when accepted) and
    ``added``, a map of the fields whose names are not declared (of a repeated
    name, the first).
    """
    mine = lines.where(kind_of(F.col("file_path")) == kind)
    headers = (mine.where(F.col("line_no") == 1)
               .select("file_path", header_names(F.col("line")).alias("_header")))
    data = (mine.where(F.col("line_no") > 1)
            .withColumn("raw", F.regexp_replace(F.col("line"), "\r\\z", ""))
            .where(~F.col("raw").rlike("^\\s*$"))
            .join(headers, "file_path", "left")
            # A generated column: filters on the parsed columns are not pushed below it with a copy of the split each.
            .withColumn("_fields", F.explode(F.array(split_fields(F.col("raw"))))))
    count_ok = F.coalesce(F.size("_fields") == F.size("_header"), F.lit(False))
    # First pick each declared column's raw text by header position (once per column) ...
    raw_values = []
    for name, _ in TABLE_COLUMNS[kind]:
        pos = F.coalesce(F.array_position(F.col("_header"), F.lit(name)), F.lit(0)).cast("int")
        raw_values.append(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos)).alias(f"_v_{name}"))
    declared = F.array(F.lit(""), *[F.lit(name) for name, _ in TABLE_COLUMNS[kind]])
    extra = F.array_except("_header", declared)
    added = F.map_from_arrays(extra, F.transform(extra, lambda n: F.try_element_at(
        F.col("_fields"), F.array_position(F.col("_header"), n).cast("int"))))
    data = data.select("file_path", "line_no", "landed_at", "raw", count_ok.alias("_count_ok"), added.alias("added"), *raw_values)
    # ... then type it and collect the reasons from those columns.
    typed, problems = [], []
    for name, dtype in TABLE_COLUMNS[kind]:
        value = F.col(f"_v_{name}")
        converted, reason = _check(value, dtype)
        typed.append(converted.cast(dtype).alias(name))
        if name in REQUIRED[kind]:
            problems.append(F.when(value.isNull(), F.lit("null_key")))
        if reason:
            problems.append(F.when(value.isNotNull() & converted.isNull(), F.lit(reason)))
    reasons = F.when(~F.col("_count_ok"), F.array(F.lit("field_count"))).otherwise(
        F.array_sort(F.array_distinct(F.filter(F.array(*problems), lambda r: r.isNotNull()))))
    return data.select(*typed, "file_path", "line_no", "landed_at", "raw", reasons.alias("reasons"), "added")


def load_csv(lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows with file_path and line_no, rejected lines with reasons)."""
    parsed = parse_lines(lines, kind)
    names = [n for n, _ in TABLE_COLUMNS[kind]]
    accepted = parsed.where(F.size("reasons") == 0).select(*names, "file_path", "line_no")
    return accepted, rejects_of(parsed, kind)


def rejects_of(parsed: DataFrame, kind: str) -> DataFrame:
    return (parsed.where(F.size("reasons") > 0)
            .select("file_path", "line_no", F.lit(kind).alias("kind"), "reasons", "raw"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every rejected data line of the three kinds, with all reasons and the raw line."""
    parts = [rejects_of(parse_lines(lines, k), k) for k in KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def header_drift(lines: DataFrame) -> DataFrame:
    """Per file: declared columns missing, extra header names, and whether order differs."""
    heads = (lines.where(F.col("line_no") == 1)
             .select("file_path", kind_of(F.col("file_path")).alias("kind"),
                     header_names(F.col("line")).alias("h"))
             .where(F.col("kind").isin(*KINDS)))
    declared = F.when(F.col("kind") == "orders", F.array(*[F.lit(n) for n, _ in TABLE_COLUMNS["orders"]])) \
        .when(F.col("kind") == "customers", F.array(*[F.lit(n) for n, _ in TABLE_COLUMNS["customers"]])) \
        .otherwise(F.array(*[F.lit(n) for n, _ in TABLE_COLUMNS["products"]]))
    heads = heads.withColumn("d", declared)
    present_in_header_order = F.filter("h", lambda x: F.array_contains(F.col("d"), x))
    present_in_declared_order = F.filter("d", lambda x: F.array_contains(F.col("h"), x))
    return heads.select(
        "file_path", "kind",
        F.filter("d", lambda x: ~F.array_contains(F.col("h"), x)).alias("missing_columns"),
        F.filter("h", lambda x: ~F.array_contains(F.col("d"), x)).alias("extra_columns"),
        (F.array_distinct(present_in_header_order) != present_in_declared_order).alias("reordered"))


def merge_schemas(lines: DataFrame, kind: str) -> tuple[DataFrame, list[str]]:
    """Accepted rows of ``kind`` with the columns that only some of its files have, and the names of these.

    The rows have the declared columns, ``file_path``, ``line_no`` and ``added``,
    a map by name. A name counts if any file of the kind has it, wherever the
    file comes in the order of arrival; rows of files without it lack the entry.
    """
    extra = header_drift(lines).where(F.col("kind") == kind).select(F.explode("extra_columns").alias("name"))
    names = sorted(r["name"] for r in extra.where("name <> ''").distinct().collect())
    declared = [n for n, _ in TABLE_COLUMNS[kind]]
    accepted = parse_lines(lines, kind).where(F.size("reasons") == 0)
    return accepted.select(*declared, "file_path", "line_no", "added"), names


def with_added_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    """Rows of ``merge_schemas`` with each added column as one of its own.

    Tables don't tell upper from lower case in names: a name that differs from an
    earlier one only in case gets a number.
    """
    taken, columns = {c.lower() for c in rows.columns}, []
    for name in names:
        own, n = name, 1
        while own.lower() in taken:
            n += 1
            own = f"{name}_{n}"
        taken.add(own.lower())
        columns.append(F.try_element_at("added", F.lit(name)).alias(own))
    return rows.select("*", *columns).drop("added")


def upsert(current: DataFrame, lines: DataFrame, kind: str, key: str) -> DataFrame:
    """Merge the accepted lines of ``kind`` into ``current`` by ``key``.

    For each incoming key the line from the latest ``landed_at``, then the
    greatest ``file_path``, then the greatest ``line_no`` wins and replaces
    every current row of that key; other current rows stay as they are.
    Applying the same lines again gives the same table.
    """
    names = [n for n, _ in TABLE_COLUMNS[kind]]
    parsed = parse_lines(lines, kind)
    incoming = parsed.where(F.size("reasons") == 0).select(*names, "landed_at", "file_path", "line_no")
    winners = least_row_per_key(incoming, [key], ["landed_at", "file_path", "line_no"], descending=True)
    kept = current.select(*names).join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*names))
