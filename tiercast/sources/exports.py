"""Parse CSV and JSON Lines exports record by record in the JVM, without a shuffle.

The input has one row per text line (``schemas.EXPORT_RECORDS``). Spark's built-in readers silently repair or
truncate malformed records, so each record's syntax is validated here before its fields are cast.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.functions.parsing import normalize_file_uri
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import materialise
from tiercast.sources.schemas import EXPORT_NAMES, LINE_COLUMNS
from tiercast.sources.text_lines import cast_lines

RECORD_COLUMNS = ("record_id", "file_name", "line_no", "body")

# Possessive quantifiers prevent backtracking, so matching takes linear time and long records cannot overflow the stack.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"

_JSON_TEXT = r'(?:[^"\\]++|\\.)*+'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_JSON_UP_TO_SCALAR = rf'(?:[^":]++|"{_JSON_TEXT}"|:(?!\s*+["0-9-]))*+:\s*+'
_JSON_NEXT_SCALAR = rf'\G({_JSON_UP_TO_SCALAR})(?:"({_JSON_TEXT})"|({_JSON_NUMBER}))'
_SCALAR_MARKER = "="
_SENTINEL_ID = "end"
_STRICT_JSON = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    "columnNameOfCorruptRecord": "_corrupt",
}


def read_export_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.csv`` and ``.jsonl`` files under ``input_dir`` as one record per line, with per-file line numbers.

    Lines end at LF, CR or CRLF, and any byte-order mark is dropped. Large files are split across tasks, so
    each block's line number offset is derived from the cumulative line count of the file's blocks.
    """
    raw_df = spark.read.text(
        input_dir, pathGlobFilter="*.{csv,jsonl}", recursiveFileLookup=True
    )
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    lines = materialise(
        raw_df.select(
            block, F.monotonically_increasing_id().alias("record_id"), "value"
        )
    )
    block_stats = lines.groupBy("block").agg(
        F.max("record_id").alias("last_id"), F.count("*").alias("size")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("block.file_path").orderBy("block.file_block_start")
    )
    file_name = normalize_file_uri(F.col("block.file_path")).alias("file_name")
    block_offsets = materialise(
        block_stats.select(
            "block", file_name, (last_line_no - F.col("last_id")).alias("shift")
        )
    )
    lines_with_offsets = lines.join(broadcast_if_small(block_offsets), "block")
    return lines_with_offsets.selectExpr(
        "record_id", "file_name", "record_id + shift AS line_no", "value AS body"
    )


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Parse ``.csv`` records, skipping each file's header. Each must have seven fields in ``LINE_COLUMNS`` order."""
    body = F.col("body")
    fields = F.regexp_extract_all(
        F.concat(body, F.lit(",")), F.lit(rf"\G({_CSV_FIELD}),"), 1
    )
    reject_reason = F.when(~body.rlike(_CSV_RECORD), "broken_quotes").when(
        F.size("fields") != len(LINE_COLUMNS), "wrong_field_count"
    )
    parsed_df = (
        records.filter(F.col("file_name").endswith(".csv") & (F.col("line_no") != 1))
        .withColumn("fields", F.transform(fields, _unquote))
        .withColumn("reason", reject_reason)
    )
    return cast_lines(parsed_df, keep=RECORD_COLUMNS)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_json_records(records: DataFrame) -> DataFrame:
    """Parse ``.jsonl`` records. Each must be a single JSON object keyed by the export column names."""
    is_well_formed = (
        f"json._corrupt IS NULL AND get(json.objects, 1).order_id = '{_SENTINEL_ID}'"
    )
    values = F.array(*(f"object.`{name}`" for name in EXPORT_NAMES.values()))
    reject_reason = F.when(F.isnull("object"), "not_a_json_object").when(
        F.exists(values, lambda value: ~value.startswith(_SCALAR_MARKER)),
        "neither_text_nor_number",
    )
    parsed_df = (
        records.filter(F.col("file_name").endswith(".jsonl"))
        .withColumn("json", _parse_json(F.col("body")))
        .withColumn(
            "object", F.expr(f"if({is_well_formed}, get(json.objects, 0), NULL)")
        )
        .withColumns(
            {
                "fields": F.transform(values, lambda value: F.substr(value, F.lit(2))),
                "reason": reject_reason,
            }
        )
    )
    return cast_lines(parsed_df, keep=RECORD_COLUMNS)


def _parse_json(body: Column) -> Column:
    """Parse the record, followed by a sentinel object, into the ``objects`` array.

    ``from_json`` converts numbers via a double and does not distinguish ``true`` from ``"true"``, so each string
    and number is first rewritten as a marker-prefixed string that preserves the original text. It also ignores
    trailing content after the first value; the unmarked sentinel is the second element only if there is none.
    """
    marked_body = F.regexp_replace(body, _JSON_NEXT_SCALAR, f'$1"{_SCALAR_MARKER}$2$3"')
    document = F.concat(
        F.lit('{"objects":['),
        marked_body,
        F.lit(f',{{"order_id":"{_SENTINEL_ID}"}}]}}'),
    )
    fields_ddl = ", ".join(f"`{name}`: string" for name in EXPORT_NAMES.values())
    return F.from_json(
        document, f"objects array<struct<{fields_ddl}>>, _corrupt string", _STRICT_JSON
    )
