"""Jobs over uploaded salary CSV lines (``salary_lines``).

Lines are ``years,salary,time``; files may have a header, CR line ends, blank and junk lines.
The jobs summarise salaries per years value, fit salary on years by least squares (whole table
or one line per file), store the fits and score lines with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from plover.functions.numbers import parse_finite_double, trimmed
from plover.functions.split import is_held_out
from plover.operators import keyed, records, regression
from plover.session import materialise, scratch_path
from plover.sinks import tables
from plover.sinks.files import write_lines
from plover.sources.tables import read_table

HOLDOUT_FRACTION = 0.2
SEED = 0


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "salary_lines")


def _out(spark: SparkSession, output: str | None, label: str) -> str:
    return output or scratch_path(spark, label)


# --- parsing -------------------------------------------------------------------------------


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split at every comma: line_id, fields."""
    lines = _lines(spark, tables_dir)
    return records.split_fields(lines).select("line_id", "fields")


def _quarantined(spark: SparkSession, parsed: records.Parsed, output: str | None, label: str) -> DataFrame:
    """The parsed rows, after writing the rejected lines with their reasons to ``<output>/rejects``."""
    parsed.rejects.write.mode("errorifexists").parquet(f"{_out(spark, output, label)}/rejects")
    return parsed.rows


def parse_ints_or_zero(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Three-field lines as three integers, all zero when any field is not an integer.

    Lines without exactly three fields go to ``<output>/rejects`` with the reason.
    """
    return _quarantined(spark, records.parse_ints_or_zero(_lines(spark, tables_dir)), output, "parse_ints_or_zero")


def parse_doubles(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Data lines (header line skipped) whose first two fields are finite numbers, as doubles.

    All other data lines go to ``<output>/rejects`` with the reason.
    """
    return _quarantined(spark, records.parse_doubles(_lines(spark, tables_dir)), output, "parse_doubles")


def project_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records reduced to key = years, value = salary."""
    rows = records.parse_ints_or_zero(_lines(spark, tables_dir)).rows
    return records.project_key_value(rows, "years", "salary", keep=("line_id",))


# --- keyed summaries -----------------------------------------------------------------------


def mean_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per years key."""
    rows = records.parse_ints_or_zero(_lines(spark, tables_dir)).rows
    return keyed.mean_by_key(rows, "years", "salary", "mean_salary")


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows per years key."""
    rows = records.parse_ints_or_zero(_lines(spark, tables_dir)).rows
    return keyed.count_by_key(rows, "years", "row_count")


def group_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All salaries of each years key, sorted, repeats kept."""
    rows = records.parse_ints_or_zero(_lines(spark, tables_dir)).rows
    return keyed.group_values(rows, "years", "salary", "salaries")


def keyed_summary(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Mean salary and line count per years value, written as text lines 'key,mean,count'.

    Every line of every file counts, headers included (they parse to key 0). Lines without
    three fields go to ``<output>/rejects``; the summary is stored at ``<output>/summary`` and
    rendered to ``<output>/lines``. Returns years_key, mean_salary, row_count.
    """
    out = _out(spark, output, "keyed_summary")
    parsed = records.parse_ints_or_zero(_lines(spark, tables_dir))
    parsed.rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    summary = keyed.keyed_mean_and_count(
        parsed.rows, "years", "salary", ("mean_salary", "row_count")
    ).withColumnRenamed("years", "years_key")
    summary = materialise(summary, f"{out}/summary")
    rendered = keyed.format_delimited(summary, "years_key", "mean_salary", "row_count")
    write_lines(rendered, "line", f"{out}/lines")
    return summary


def format_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed summary rendered as 'key,mean,count' lines: years_key, line."""
    rows = records.parse_ints_or_zero(_lines(spark, tables_dir)).rows
    summary = keyed.keyed_mean_and_count(rows, "years", "salary", ("mean_salary", "row_count"))
    return keyed.format_delimited(
        summary.withColumnRenamed("years", "years_key"), "years_key", "mean_salary", "row_count"
    )


def cogroup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salaries per years value co-grouped with post-line ids per line length."""
    rows = records.parse_ints_or_zero(_lines(spark, tables_dir)).rows
    left = records.project_key_value(rows, "years", "salary")
    post_lines = read_table(spark, tables_dir, "post_lines")
    right = post_lines.select(
        F.length("value").cast("bigint").alias("key"), F.col("line_id").alias("value")
    )
    return keyed.cogroup_by_key(left, right)


# --- regression ----------------------------------------------------------------------------


def _decimal_points(spark: SparkSession, tables_dir: str, skip_header: bool) -> DataFrame:
    return records.parse_doubles(
        _lines(spark, tables_dir), skip_header=skip_header, keep=("line_id", "source_file")
    ).rows


def fit_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of salary on years over all valid data lines: slope, intercept, n."""
    return regression.fit_ols(_decimal_points(spark, tables_dir, True), "years", "salary")


def fit_ols_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An independent least-squares line per uploaded file."""
    points = _decimal_points(spark, tables_dir, True)
    return regression.fit_ols_by_group(points, "source_file", "years", "salary")


def score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid point scored with the whole-table line: line_id, years, predicted_salary."""
    points = _decimal_points(spark, tables_dir, True)
    slope, intercept = regression.model_constants(regression.fit_ols(points, "years", "salary"))
    scored = regression.score_with_constants(points, "years", slope, intercept, "predicted_salary")
    return scored.select("line_id", "years", "predicted_salary")


def _holdout_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = _decimal_points(spark, tables_dir, False)
    return points.withColumn(
        "held_out", is_held_out(F.col("line_id"), HOLDOUT_FRACTION, SEED)
    )


def load_linear_model(spark: SparkSession, model_path: str) -> tuple[float | None, float | None]:
    """Slope and intercept stored by ``holdout_regression``, read once per job."""
    return regression.model_constants(spark.read.parquet(model_path))


def fit_holdout_model(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit salary on years over the seeded 80% training split and store the one-row model."""
    points = _holdout_points(spark, tables_dir)
    regression.fit_ols(points.where(~F.col("held_out")), "years", "salary").write.mode("overwrite").parquet(model_path)
    return spark.read.parquet(model_path)


def holdout_regression(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fit salary on years over the seeded 80% training split and predict the held-out lines.

    Points are three-field lines whose first two fields are finite numbers (no header skip).
    The fitted model is stored at ``<output>/model`` for later scoring, and the predictions
    replace the contents of the prediction table stored under ``<output>/predictions``.
    """
    out = _out(spark, output, "holdout_regression")
    points = _holdout_points(spark, tables_dir)
    fit_holdout_model(spark, tables_dir, f"{out}/model")
    slope, intercept = load_linear_model(spark, f"{out}/model")
    if slope is None:
        predictions = points.limit(0)
    else:
        predictions = points.where("held_out")
    predictions = regression.score_with_constants(
        predictions, "years", slope, intercept, "predicted_salary"
    ).select("line_id", "years", "salary", "predicted_salary")
    name = tables.unique_table_name("salary_predictions")
    tables.overwrite_table(predictions, name, f"{out}/predictions")
    return spark.table(name)


def grouped_regression(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One salary-on-years line per uploaded file, fitted on its training split.

    Models (source_file, slope, intercept, n) are stored at ``<output>/models``; the held-out
    lines of files with a model are predicted with their own file's model, stored at
    ``<output>/predictions`` and written as text lines to ``<output>/lines``.
    """
    out = _out(spark, output, "grouped_regression")
    points = _holdout_points(spark, tables_dir)
    models = regression.fit_ols_by_group(
        points.where(~F.col("held_out")), "source_file", "years", "salary"
    )
    models = materialise(models, f"{out}/models")
    scored = regression.score_by_group(
        points.where("held_out"), models, "source_file", "years", "predicted_salary"
    ).select("source_file", "line_id", "years", "salary", "slope", "intercept", "predicted_salary")
    scored = materialise(scored, f"{out}/predictions")
    text = scored.select(
        F.concat_ws(",", "source_file", F.col("line_id").cast("string"),
                    F.col("years").cast("string"), F.col("predicted_salary").cast("string"))
        .alias("line")
    )
    write_lines(text, "line", f"{out}/lines")
    return scored


def score_with_stored_model(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                            output: str | None = None, table: str | None = None) -> DataFrame:
    """Score every three-field line with the stored whole-table model and append to ``table``.

    A named table lasts over runs; without a name the rows go to a new one.

    Fields are read as in the keyed summary (integers, else both zero); numbers stay typed.
    Lines without three fields go to ``<output>/rejects``. Without ``model_path`` the model is
    first fitted and stored as ``holdout_regression`` fits it.
    """
    out = _out(spark, output, "score_with_stored_model")
    if model_path is None:
        model_path = f"{out}/model"
        fit_holdout_model(spark, tables_dir, model_path)
    slope, intercept = load_linear_model(spark, model_path)
    parsed = records.parse_ints_or_zero(_lines(spark, tables_dir))
    parsed.rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    scored = regression.score_with_constants(
        parsed.rows, "years", slope, intercept, "predicted_salary"
    ).select("line_id", "years", "salary", "predicted_salary")
    name = table or tables.unique_table_name("salary_scored")
    tables.append_table(scored, name, f"{out}/scored")
    return spark.table(name)


def cast_to_schema(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Scored lines turned into a sink's string and 32-bit float columns by typed casts."""
    scored = score_with_stored_model(spark, tables_dir, output=output)
    return scored.select(
        "line_id",
        F.col("years").cast("string").alias("years"),
        F.col("salary").cast("string").alias("salary"),
        F.col("predicted_salary").cast("float").alias("predicted"),
    )


def approx_salary_quantiles_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of salary per file (rank error far under 1%).

    ``percentile_approx`` keeps a mergeable sketch per group, so a large file is summarised
    across many tasks and each answer is one of the file's own salaries.
    """
    points = _decimal_points(spark, tables_dir, True)
    return points.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary", [0.5, 0.9], 10000).alias("_q"),
    ).select("source_file", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Salaries at or above this magnitude are taken as corrupt (the uploads hold 21-digit values).
OVERSIZED_SALARY = 1e12


def salary_line_quality_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file, how many lines fall in each quality class, in one aggregate pass.

    Each line lands in the first class it meets: header (line 0 whose first field is not a
    number), blank, wrong field count (not three), non-numeric (years or salary not a finite
    number), negative salary, oversized salary (magnitude of 1e12 or more), else valid. The
    classes add up to the file's lines, so the report shows what the fits would swallow.
    """
    lines = _lines(spark, tables_dir)
    parts = records.comma_fields(F.col("value"))
    x = parse_finite_double(parts.getItem(0))
    y = parse_finite_double(parts.getItem(1))
    blank = trimmed(F.col("value")) == ""
    cls = (
        F.when((F.col("line_no") == 0) & x.isNull() & ~blank, "header")
        .when(blank, "blank")
        .when(F.size(parts) != 3, "wrong_field_count")
        .when(x.isNull() | y.isNull(), "non_numeric")
        .when(y < 0, "negative_salary")
        .when(F.abs(y) >= OVERSIZED_SALARY, "oversized_salary")
        .otherwise("valid")
    )
    classes = ["header", "blank", "wrong_field_count", "non_numeric", "negative_salary",
               "oversized_salary", "valid"]
    tagged = lines.select("source_file", cls.alias("cls"))
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col("cls") == c).alias(c) for c in classes]
    )


def robust_fit_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file, the salary-on-years line fitted on its valid lines only (non-negative
    salaries under 1e12), next to the plain fit over all of its numeric data lines.

    Both fits are the same grouped aggregates; the difference shows how much corrupt salaries
    move a file's line. Data lines are those of ``parse_doubles`` (line 0 skipped).
    """
    points = _decimal_points(spark, tables_dir, True)
    clean = points.where((F.col("salary") >= 0) & (F.col("salary") < OVERSIZED_SALARY))
    robust = regression.fit_ols_by_group(clean, "source_file", "years", "salary")
    plain = regression.fit_ols_by_group(points, "source_file", "years", "salary").select(
        "source_file", F.col("slope").alias("plain_slope"), F.col("intercept").alias("plain_intercept"),
        F.col("n").alias("plain_n"),
    )
    joined = plain.join(robust, "source_file", "left")
    return joined.select(
        "source_file", "slope", "intercept", F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        "plain_slope", "plain_intercept", "plain_n",
    )


SALARY_TABLE_SCHEMA = StructType([
    StructField("source_file", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("years", StringType(), False),
    StructField("salary", StringType(), False),
    StructField("time", StringType(), False),
])


def load_salary_table(spark: SparkSession, tables_dir: str, output: str | None = None, table: str | None = None) -> DataFrame:
    """Bulk-load salary files into an all-string, not-null table, skipping each file's first line.

    Rows are added to ``table``, which lasts over runs; without a name they go to a new one.

    A trailing CR is removed, lines are split at every comma, and lines of exactly three fields
    load unchanged; others go to ``<output>/rejects``. Loaded and rejected counts are written to
    ``<output>/counts``. Returns the loaded table.
    """
    out = _out(spark, output, "load_salary_table")
    lines = _lines(spark, tables_dir).where(F.col("line_no") != 0)
    parts = records.comma_fields(F.regexp_replace("value", r"\r\z", ""))
    tagged = lines.select("source_file", "line_no", "line_id", "value", parts.alias("_p"))
    tagged = materialise(tagged, f"{out}/staged")
    loaded = tagged.where(F.size("_p") == 3).select(
        "source_file", "line_no",
        F.col("_p")[0].alias("years"), F.col("_p")[1].alias("salary"), F.col("_p")[2].alias("time"),
    )
    rejected = tagged.where(F.size("_p") != 3).select("source_file", "line_no", "line_id", "value")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejects")
    name = table or tables.unique_table_name("salary_table")
    tables.ensure_table(spark, name, SALARY_TABLE_SCHEMA, f"{out}/table")
    tables.checked_insert(loaded, name)
    counts = tagged.agg(
        F.count_if(F.size("_p") == 3).alias("loaded"), F.count_if(F.size("_p") != 3).alias("rejected")
    )
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    return spark.table(name)


# --- DuckDB statements of the same results, over the input tables as views -----------------

# Three-field lines with each field trimmed and parsed as a 64-bit integer (null if not one).
_THREE_INT_FIELDS_SQL = r"""
  SELECT line_id, source_file, a, b, c,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN try_cast(a AS BIGINT) END AS ia,
         CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN try_cast(b AS BIGINT) END AS ib,
         CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN try_cast(c AS BIGINT) END AS ic
  FROM (
    SELECT line_id, source_file,
           regexp_replace(p[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS a,
           regexp_replace(p[2], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS b,
           regexp_replace(p[3], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c
    FROM (SELECT line_id, source_file, string_split(value, ',') AS p FROM salary_lines)
    WHERE len(p) = 3
  )
"""

PARSE_INTS_OR_ZERO_SQL = rf"""
SELECT line_id,
       CASE WHEN ia IS NOT NULL AND ib IS NOT NULL AND ic IS NOT NULL THEN ia ELSE 0 END AS years,
       CASE WHEN ia IS NOT NULL AND ib IS NOT NULL AND ic IS NOT NULL THEN ib ELSE 0 END AS salary,
       CASE WHEN ia IS NOT NULL AND ib IS NOT NULL AND ic IS NOT NULL THEN ic ELSE 0 END AS time
FROM ({_THREE_INT_FIELDS_SQL})
"""

SPLIT_FIELDS_SQL = "SELECT line_id, string_split(value, ',') AS fields FROM salary_lines"

PROJECT_KEY_VALUE_SQL = f"SELECT line_id, years AS key, salary AS value FROM ({PARSE_INTS_OR_ZERO_SQL})"

MEAN_BY_KEY_SQL = f"SELECT years, avg(salary::DOUBLE) AS mean_salary FROM ({PARSE_INTS_OR_ZERO_SQL}) GROUP BY years"

COUNT_BY_KEY_SQL = f"SELECT years, count(*) AS row_count FROM ({PARSE_INTS_OR_ZERO_SQL}) GROUP BY years"

GROUP_VALUES_SQL = f"SELECT years, list_sort(list(salary)) AS salaries FROM ({PARSE_INTS_OR_ZERO_SQL}) GROUP BY years"

KEYED_SUMMARY_SQL = f"""
SELECT years AS years_key, avg(salary::DOUBLE) AS mean_salary, count(*) AS row_count
FROM ({PARSE_INTS_OR_ZERO_SQL}) GROUP BY years
"""

FORMAT_DELIMITED_SQL = f"""
SELECT years_key,
       years_key::VARCHAR || ',' ||
       CASE WHEN mean_salary = trunc(mean_salary) AND abs(mean_salary) < 1e15
            THEN trunc(mean_salary)::BIGINT::VARCHAR || '.0'
            ELSE mean_salary::VARCHAR END
       || ',' || row_count::VARCHAR AS line
FROM ({KEYED_SUMMARY_SQL})
"""

COGROUP_BY_KEY_SQL = f"""
WITH l AS (SELECT years AS key, list_sort(list(salary)) AS v FROM ({PARSE_INTS_OR_ZERO_SQL}) GROUP BY years),
     r AS (SELECT length(value)::BIGINT AS key, list_sort(list(line_id)) AS v FROM post_lines GROUP BY 1)
SELECT coalesce(l.key, r.key) AS key,
       coalesce(l.v, []::BIGINT[]) AS left_values,
       coalesce(r.v, []::BIGINT[]) AS right_values
FROM l FULL OUTER JOIN r ON l.key IS NOT DISTINCT FROM r.key
"""

# Lines with three fields whose first two are finite decimal numerals, as doubles.
_DOUBLE_POINTS_SQL = r"""
  SELECT line_id, source_file, line_no, try_cast(a AS DOUBLE) AS years, try_cast(b AS DOUBLE) AS salary
  FROM (
    SELECT line_id, source_file, line_no,
           regexp_replace(p[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS a,
           regexp_replace(p[2], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS b
    FROM (SELECT line_id, source_file, line_no, string_split(value, ',') AS p FROM salary_lines)
    WHERE len(p) = 3
  )
  WHERE regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(a AS DOUBLE)) AND isfinite(try_cast(b AS DOUBLE))
"""

PARSE_DOUBLES_SQL = f"SELECT line_id, years, salary FROM ({_DOUBLE_POINTS_SQL}) WHERE line_no <> 0"

# Least squares with the constant-x rule, as aggregate expressions over years and salary.
_OLS_SQL = """
  CASE WHEN count(*) = 0 THEN NULL WHEN min(years) = max(years) THEN 0.0
       ELSE regr_slope(salary, years) END AS slope,
  CASE WHEN count(*) = 0 THEN NULL WHEN min(years) = max(years) THEN avg(salary)
       ELSE regr_intercept(salary, years) END AS intercept,
  count(*) AS n
"""

FIT_OLS_SQL = f"SELECT {_OLS_SQL} FROM ({PARSE_DOUBLES_SQL})"

FIT_OLS_BY_GROUP_SQL = f"""
SELECT source_file, {_OLS_SQL}
FROM ({_DOUBLE_POINTS_SQL}) WHERE line_no <> 0 GROUP BY source_file
"""

SCORE_LINEAR_SQL = f"""
SELECT p.line_id, p.years, m.intercept + m.slope * p.years AS predicted_salary
FROM ({PARSE_DOUBLES_SQL}) p, ({FIT_OLS_SQL}) m
"""

_HOLDOUT_POINTS_SQL = f"""
  SELECT *, ('0x' || substr(md5('0:' || line_id::VARCHAR), 1, 8))::BIGINT < 0.2 * 4294967296 AS held_out
  FROM ({_DOUBLE_POINTS_SQL})
"""

_HOLDOUT_MODEL_SQL = f"SELECT {_OLS_SQL} FROM ({_HOLDOUT_POINTS_SQL}) WHERE NOT held_out"

HOLDOUT_REGRESSION_SQL = f"""
SELECT p.line_id, p.years, p.salary, m.intercept + m.slope * p.years AS predicted_salary
FROM ({_HOLDOUT_POINTS_SQL}) p, ({_HOLDOUT_MODEL_SQL}) m
WHERE p.held_out AND m.n > 0
"""

GROUPED_REGRESSION_SQL = f"""
WITH pts AS ({_HOLDOUT_POINTS_SQL}),
     m AS (SELECT source_file, {_OLS_SQL} FROM pts WHERE NOT held_out GROUP BY source_file)
SELECT p.source_file, p.line_id, p.years, p.salary, m.slope, m.intercept,
       m.intercept + m.slope * p.years AS predicted_salary
FROM pts p JOIN m USING (source_file)
WHERE p.held_out
"""

SCORE_WITH_STORED_MODEL_SQL = f"""
SELECT p.line_id, p.years, p.salary, m.intercept + m.slope * p.years AS predicted_salary
FROM ({PARSE_INTS_OR_ZERO_SQL}) p, ({_HOLDOUT_MODEL_SQL}) m
"""

CAST_TO_SCHEMA_SQL = f"""
SELECT line_id, years::VARCHAR AS years, salary::VARCHAR AS salary, predicted_salary::FLOAT AS predicted
FROM ({SCORE_WITH_STORED_MODEL_SQL})
"""

LOAD_SALARY_TABLE_SQL = """
SELECT source_file, line_no, p[1] AS years, p[2] AS salary, p[3] AS time
FROM (SELECT source_file, line_no, string_split(regexp_replace(value, '\r$', ''), ',') AS p
      FROM salary_lines WHERE line_no <> 0)
WHERE len(p) = 3
"""

SALARY_LINE_QUALITY_PER_FILE_SQL = r"""
WITH t AS (
  SELECT source_file, line_no, p,
         regexp_replace(value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' AS blank,
         CASE WHEN regexp_full_match(regexp_replace(p[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(regexp_replace(p[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE))
              THEN try_cast(regexp_replace(p[1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(regexp_replace(p[2], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(try_cast(regexp_replace(p[2], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE))
              THEN try_cast(regexp_replace(p[2], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS DOUBLE) END AS y
  FROM (SELECT source_file, line_no, value, string_split(value, ',') AS p FROM salary_lines)
), c AS (
  SELECT source_file,
         CASE WHEN line_no = 0 AND x IS NULL AND NOT blank THEN 'header'
              WHEN blank THEN 'blank'
              WHEN len(p) <> 3 THEN 'wrong_field_count'
              WHEN x IS NULL OR y IS NULL THEN 'non_numeric'
              WHEN y < 0 THEN 'negative_salary'
              WHEN abs(y) >= 1e12 THEN 'oversized_salary'
              ELSE 'valid' END AS cls
  FROM t
)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE cls = 'header') AS header,
       count(*) FILTER (WHERE cls = 'blank') AS blank,
       count(*) FILTER (WHERE cls = 'wrong_field_count') AS wrong_field_count,
       count(*) FILTER (WHERE cls = 'non_numeric') AS non_numeric,
       count(*) FILTER (WHERE cls = 'negative_salary') AS negative_salary,
       count(*) FILTER (WHERE cls = 'oversized_salary') AS oversized_salary,
       count(*) FILTER (WHERE cls = 'valid') AS valid
FROM c GROUP BY source_file
"""

ROBUST_FIT_BY_GROUP_SQL = f"""
WITH pts AS ({_DOUBLE_POINTS_SQL}),
     plain AS (SELECT source_file, {_OLS_SQL} FROM pts WHERE line_no <> 0 GROUP BY source_file),
     robust AS (SELECT source_file, {_OLS_SQL} FROM pts
                WHERE line_no <> 0 AND salary >= 0 AND salary < 1e12 GROUP BY source_file)
SELECT p.source_file, r.slope, r.intercept, coalesce(r.n, 0) AS n,
       p.slope AS plain_slope, p.intercept AS plain_intercept, p.n AS plain_n
FROM plain p LEFT JOIN robust r USING (source_file)
"""
