"""Raw CSV export files stored as rows of (file_name, exported_at, body).

Each body is a whole CSV file: a header, then records. Records are split and
parsed on the JVM with built-in functions, so no file ever passes through
Python or the driver:

* records are cut from the body by a regular expression that keeps quoted
  fields whole (a quoted ADDRESS may span lines), and become rows at once;
* each record is cut into its text fields, however many it has, with doubled
  quotes unescaped;
* fields bind to columns by the file's own header, so column order may vary
  per file and unknown columns are ignored;
* text becomes typed values with the strict parsers of
  ``refundguard.functions.parsing``; malformed values become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundguard.functions import parsing

# One CSV record: quoted fields (which may hold commas, line breaks and doubled
# quotes) and unquoted runs, up to an unquoted line break.
_RECORD = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'
# One field of a record, after the comma before it.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

LEDGER_HEADER = ("COMPANY_ID", "FF_ID", "TRANSACTION_ON", "PAYMENT_AMOUNT", "AMOUNT_REFUNDED", "IS_DISPUTE")
ACCOUNT_HEADER = (
    "ACCOUNT_ID", "COMPANY_ID", "COMPANY_TYPE", "MEMBER_SEGMENT_ATV", "MONTHS_AGE",
    "NO_OF_EMPLOYEES", "GPV_2YEARS", "PROJECTS_2YEARS", "PAYMENTS_NOT_MANUAL", "ADDRESS",
    "WEBSITE_URL",
)


def _fields(record: Column) -> Column:
    """The text fields of one record, in order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def records(files: DataFrame, number: str) -> DataFrame:
    """One row per record: ``file_name``, ``number`` (ordinal after the header,
    from 1), ``header`` (the file's upper-cased column names) and ``fields``
    (the record's text fields by position).

    The fields pass through a generator of one element, so later filters and
    projections refer to them instead of parsing the record again.
    """
    header = header_names(F.regexp_extract(F.col("body"), _RECORD, 0))
    lines = files.select("file_name", "body", header.alias("header")).select(
        "file_name", "header", F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(_RECORD), 0)).alias("_i", "_record"))
    return with_fields(lines.where(F.col("_i") > 0), F.col("_record"),
                       "file_name", F.col("_i").cast("int").alias(number), "header")


def header_names(line: Column) -> Column:
    """The upper-cased column names of a header line, which may begin with a
    byte-order mark."""
    return F.transform(_fields(F.regexp_replace(line, "^\ufeff", "")), lambda h: F.upper(parsing.strip_blanks(h)))


def with_fields(lines: DataFrame, record: Column, *keep) -> DataFrame:
    """The ``keep`` columns and the text ``fields`` of each line's ``record``."""
    return lines.select(*keep, F.explode(F.array(_fields(record))).alias("fields"))


def field(name: str) -> Column:
    """Raw text of the column ``name`` of a record, null when the file lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def _raw_fields(recs: DataFrame, keys, names) -> DataFrame:
    """Record text per named column, looked up once so later parsing steps
    refer to a column instead of repeating the lookup."""
    return recs.select(*keys, *[field(n).alias(n) for n in names])


def scan_ledger_exports(files: DataFrame) -> DataFrame:
    """Typed ledger rows of every export file, with ``line_no`` and the
    transaction time as written (``transaction_on_text``)."""
    return typed_ledger(records(files, "line_no"), "file_name", "line_no")


def typed_ledger(recs: DataFrame, *keys: str) -> DataFrame:
    """Typed ledger rows of ``recs`` (``header`` and ``fields``), after the ``keys``."""
    raw = _raw_fields(recs, keys, LEDGER_HEADER)
    texts = raw.select(*keys,
                       *[parsing.null_if_token(F.col(n)).alias(n) for n in LEDGER_HEADER],
                       F.col("TRANSACTION_ON").alias("transaction_on_text"))
    return texts.select(
        *keys,
        parsing.parse_integer(F.col("COMPANY_ID")).alias("company_id"),
        parsing.parse_integer(F.col("FF_ID")).alias("ff_id"),
        parsing.parse_instant(F.col("TRANSACTION_ON")).alias("transaction_on"),
        parsing.parse_amount(F.col("PAYMENT_AMOUNT")).alias("payment_amount"),
        parsing.parse_amount(F.col("AMOUNT_REFUNDED")).alias("amount_refunded"),
        parsing.parse_flag(F.col("IS_DISPUTE")).alias("is_dispute"),
        "transaction_on_text",
    )


_EXACT_TEXT = ("COMPANY_TYPE", "MEMBER_SEGMENT_ATV", "ADDRESS", "WEBSITE_URL")
_NUMBERS = ("MONTHS_AGE", "NO_OF_EMPLOYEES", "GPV_2YEARS", "PROJECTS_2YEARS", "PAYMENTS_NOT_MANUAL")


def scan_account_exports(files: DataFrame) -> DataFrame:
    """Typed account rows of every export file, with ``record_no``; text
    fields keep line breaks, blanks and case exactly."""
    raw = _raw_fields(records(files, "record_no"), ("file_name", "record_no"), ACCOUNT_HEADER)
    texts = raw.select("file_name", "record_no",
                       *[parsing.null_if_exact_token(F.col(n)).alias(n) for n in ACCOUNT_HEADER])
    return texts.select(
        "file_name", "record_no",
        parsing.parse_integer(F.col("ACCOUNT_ID")).alias("account_id"),
        parsing.parse_integer(F.col("COMPANY_ID")).alias("company_id"),
        *[F.col(c).alias(c.lower()) for c in _EXACT_TEXT[:2]],
        *[parsing.parse_double(F.col(c)).alias(c.lower()) for c in _NUMBERS],
        *[F.col(c).alias(c.lower()) for c in _EXACT_TEXT[2:]],
    )


def malformed_times(scanned: DataFrame) -> DataFrame:
    """Records whose time is present but does not parse."""
    return scanned.where(
        ~parsing.is_null_token(F.col("transaction_on_text")) & F.col("transaction_on").isNull()
    )


def quarantine(scanned: DataFrame) -> DataFrame:
    """Records without a usable time, with file, line, raw time and reason."""
    return scanned.where(F.col("transaction_on").isNull()).select(
        "file_name", "line_no", "transaction_on_text",
        F.when(parsing.is_null_token(F.col("transaction_on_text")), F.lit("missing time"))
        .otherwise(F.lit("malformed time")).alias("reason"),
    )


def strict_ledger(scanned: DataFrame) -> DataFrame:
    """Every record if all present times parse; otherwise a ``ValueError``
    naming the first offending file and line (a bounded one-row probe)."""
    bad = malformed_times(scanned).select("file_name", "line_no", "transaction_on_text") \
        .orderBy("file_name", "line_no").limit(1).collect()
    if bad:
        b = bad[0]
        raise ValueError(
            f"malformed transaction time {b.transaction_on_text!r} in {b.file_name} line {b.line_no}"
        )
    return scanned.drop("transaction_on_text")
