"""Contact CSV uploads: raw lines as received, parsed into positional records.

Uploads arrive as rows of (tenant, upload, line number, line). Line 1 of each
upload is a header in varying wording and is skipped. Data lines hold
first_name,last_name,phone,email by position; double quotes may enclose a field
that holds commas, and a doubled quote inside stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field, quoted or bare, with the comma before it. A comma is put in front
# of the line, so every field match is non-empty and a leading or trailing empty
# field is still counted. The quantifier in quotes is possessive, as a field of any length must
# not use up the stack; where no quote is left to close the field, its last doubled quote does.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|"(?s:.*)"(?="[^"]*\z)|[^,]*)'
UPLOAD_KEY = ["tenant_id", "upload_id", "line_no"]
CONTACT_FIELDS = ["first_name", "last_name", "phone", "email"]


def split_fields(line: Column) -> Column:
    """The fields of one CSV line (trailing CR removed), unquoted, not trimmed."""
    text = F.regexp_replace(line, "\r$", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        (F.char_length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.replace(f.substr(F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def data_lines(uploads: DataFrame) -> DataFrame:
    """Every data line (line 1 of each upload is the header) with its parsed fields."""
    return (uploads.filter(F.col("line_no") > 1)
            .select(*UPLOAD_KEY, "uploaded_by", "uploaded_at", split_fields(F.col("line")).alias("fields"))
            .dropDuplicates(UPLOAD_KEY))


def contact_records(uploads: DataFrame) -> DataFrame:
    """Data lines of exactly four fields as (first_name, last_name, phone, email) records,
    values as written, and ``name`` = first name, a space, last name."""
    lines = data_lines(uploads).filter(F.size("fields") == 4)
    return lines.select(*UPLOAD_KEY, "uploaded_by", "uploaded_at",
                        *[F.col("fields")[i].alias(c) for i, c in enumerate(CONTACT_FIELDS)]) \
        .withColumn("name", F.concat_ws(" ", "first_name", "last_name"))


def read_upload_files(spark, folder: str) -> DataFrame:
    """Contact CSV files as upload lines, shaped like the uploads table.

    Files are laid out as ``folder/tenant_id=<t>/upload_id=<u>/<file>.csv``; partition
    discovery supplies tenant and upload ids. Each file is read whole (uploads are
    small, a few MB at most, so one file fits one row) and split into lines, so
    ``line_no`` is the exact 1-based position in the file whatever the split of the
    input. A final newline does not make an extra empty line. ``uploaded_by`` is
    unknown here and ``uploaded_at`` is the file's modification time.
    """
    files = (spark.read.text(folder, wholetext=True)
             .select(F.col("tenant_id").cast("bigint").alias("tenant_id"),
                     F.col("upload_id").cast("bigint").alias("upload_id"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("uploaded_at"),
                     F.regexp_replace("value", "\n$", "").alias("text")))
    return files.select("upload_id", "tenant_id", F.lit(None).cast("bigint").alias("uploaded_by"), "file_name",
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"), "uploaded_at") \
        .select("upload_id", "tenant_id", "uploaded_by", "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                "line", "uploaded_at")
