"""Category vocabulary, indicator columns, account join, manifest and alignment.

The vocabulary of the two account categories is fitted state: it decides the
indicator columns of the feature table, so it is small by nature and is the
one thing collected to the driver. Values compare as exact
text; case and blanks make distinct values. Indicators are computed on the
account rows before the join, so a vendor without an account gets null
indicators rather than 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundguard.session import claim_output
from refundguard.config import (
    ACCOUNT_NUMERICS, CATEGORY_FIELDS, EMPLOYEES, LABEL, SEGMENT_FIELD, TYPE_FIELD, VENDOR,
)

# Hidden columns carried beside the features for the peer fallback.
TYPE_VALUE = "_type_value"
SEGMENT_VALUE = "_segment_value"
HAS_ACCOUNT = "_has_account"
PEER_COLUMNS = (TYPE_VALUE, SEGMENT_VALUE, HAS_ACCOUNT)

_SOURCE = {TYPE_FIELD: "company_type", SEGMENT_FIELD: "member_segment_atv"}


@dataclass(frozen=True)
class Entry:
    field: str
    position: int
    value: str | None
    column_name: str


@dataclass(frozen=True)
class Vocabulary:
    """Indicator entries per field, values in code-point order, null entry last."""

    entries: tuple[Entry, ...]

    def of(self, field: str) -> list[Entry]:
        return [e for e in self.entries if e.field == field]

    def values(self, field: str) -> list[str]:
        return [e.value for e in self.of(field) if e.value is not None]

    def column_names(self) -> list[str]:
        return [e.column_name for f in CATEGORY_FIELDS for e in self.of(f)]

    @staticmethod
    def from_values(values: dict[str, list[str]]) -> "Vocabulary":
        entries = []
        for field in CATEGORY_FIELDS:
            ordered = sorted(set(values.get(field, ())))
            names = _unique_names(field, ordered + [None])
            for pos, (v, n) in enumerate(zip(ordered + [None], names), start=1):
                entries.append(Entry(field, pos, v, n))
        return Vocabulary(tuple(entries))


def _unique_names(field: str, values: list[str | None]) -> list[str]:
    """``FIELD_value`` (``FIELD_nan`` for null); names equal ignoring case get
    ``__2``, ``__3``... in position order, since Spark resolves columns
    without regard to case."""
    seen: dict[str, int] = {}
    names = []
    for v in values:
        base = f"{field}_nan" if v is None else f"{field}_{v}"
        k = seen.get(base.lower(), 0) + 1
        seen[base.lower()] = k
        names.append(base if k == 1 else f"{base}__{k}")
    return names


def category_values(accounts: DataFrame) -> DataFrame:
    """Distinct non-null values of both category fields: ``field, value``."""
    return accounts.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(_SOURCE[f]).alias("value")) for f in CATEGORY_FIELDS
    ])).alias("p")).select("p.field", "p.value").where(F.col("value").isNotNull()).distinct()


def fit_vocabulary(accounts: DataFrame) -> Vocabulary:
    """The vocabulary of ``accounts``. Each value becomes a column, and column
    names live in the plan, so the values are collected."""
    values: dict[str, list[str]] = {f: [] for f in CATEGORY_FIELDS}
    for r in category_values(accounts).collect():
        values[r["field"]].append(r["value"])
    return Vocabulary.from_values(values)


VOCABULARY_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("column_name", T.StringType()),
])


def vocabulary_frame(accounts: DataFrame) -> DataFrame:
    """The vocabulary of ``accounts`` as a table, without collecting it."""
    nulls = F.explode(F.array(*[F.lit(f) for f in CATEGORY_FIELDS])).alias("field")
    spark = accounts.sparkSession
    entries = category_values(accounts).unionByName(
        spark.range(1).select(nulls).withColumn("value", F.lit(None).cast("string")))
    base = F.concat_ws("_", "field", F.coalesce("value", F.lit("nan")))
    in_order = F.col("value").asc_nulls_last()
    same = Window.partitionBy("field", F.lower(base)).orderBy(in_order)
    named = entries.withColumns({"_nth": F.row_number().over(same),
                                 "position": F.row_number().over(Window.partitionBy("field").orderBy(in_order))})
    name = F.when(F.col("_nth") == 1, base).otherwise(F.concat(base, F.lit("__"), F.col("_nth")))
    return named.select("field", "position", "value", name.alias("column_name")).to(VOCABULARY_SCHEMA)


def quoted(name: str) -> str:
    """A column reference that takes ``name`` literally (dots, blanks, backticks)."""
    return "`" + name.replace("`", "``") + "`"


def indicator(column: Column, entry: Entry) -> Column:
    hit = column.isNull() if entry.value is None else column.eqNullSafe(F.lit(entry.value))
    return hit.cast("int").alias(entry.column_name)


def account_projection(accounts: DataFrame) -> DataFrame:
    """Vendor key, both categories and the five numeric fields, as stored."""
    return accounts.select(
        F.col("company_id").alias(VENDOR),
        F.col("company_type").alias(TYPE_FIELD),
        F.col("member_segment_atv").alias(SEGMENT_FIELD),
        *[F.col(c.lower()).alias(c) for c in ("MONTHS_AGE", EMPLOYEES) + ACCOUNT_NUMERICS[1:]],
    )


def one_hot_accounts(accounts: DataFrame, vocab: Vocabulary, employees: bool = True,
                     peer_columns: bool = False) -> DataFrame:
    """One row per account row: key, numerics, then one 0/1 column per entry.

    A value missing from the vocabulary gets 0 in every indicator of its field.
    With ``peer_columns`` the raw categories and an account marker are kept
    in hidden columns for the peer fallback.
    """
    numerics = ("MONTHS_AGE", EMPLOYEES) + ACCOUNT_NUMERICS[1:] if employees else ACCOUNT_NUMERICS
    cols = [F.col("company_id").alias(VENDOR)] + [F.col(c.lower()).alias(c) for c in numerics]
    for field in CATEGORY_FIELDS:
        cols += [indicator(F.col(_SOURCE[field]), e) for e in vocab.of(field)]
    if peer_columns:
        cols += [
            F.col("company_type").alias(TYPE_VALUE),
            F.col("member_segment_atv").alias(SEGMENT_VALUE),
            F.lit(True).alias(HAS_ACCOUNT),
        ]
    return accounts.select(*cols)


def join_accounts(features: DataFrame, accounts: DataFrame, vocab: Vocabulary,
                  peer_columns: bool = False) -> DataFrame:
    """Vendor features with account numerics and indicators attached.

    A left join on the vendor key: a vendor with k account rows appears k
    times, a vendor without one once with nulls. The account side is
    projected and encoded first, so only the needed columns are shuffled;
    AQE turns the join into a broadcast when the account side is small.
    """
    encoded = one_hot_accounts(accounts, vocab, employees=False, peer_columns=peer_columns)
    encoded = encoded.where(F.col(VENDOR).isNotNull())
    joined = features.join(encoded, on=VENDOR, how="left")
    if peer_columns:
        joined = joined.withColumn(HAS_ACCOUNT, F.coalesce(F.col(HAS_ACCOUNT), F.lit(False)))
    return joined


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep vendors with a label and append it; a missing label is never 0."""
    return features.join(labels, on=VENDOR, how="inner")


# ---------------------------------------------------------------- manifest

MANIFEST_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("category", T.StringType()),
])


@dataclass(frozen=True)
class Manifest:
    """Ordered model input columns, key first, label excluded, with the
    vocabulary entry behind each indicator."""

    rows: tuple[tuple[int, str, str, str | None, str | None], ...]

    @property
    def names(self) -> list[str]:
        return [r[1] for r in self.rows]

    @property
    def inputs(self) -> list[str]:
        """Model inputs: every column but the key."""
        return [r[1] for r in self.rows if r[2] != "key"]

    def vocabulary(self) -> Vocabulary:
        values: dict[str, list[str]] = {f: [] for f in CATEGORY_FIELDS}
        for _, _, kind, field, category in self.rows:
            if kind == "indicator" and category is not None:
                values[field].append(category)
        return Vocabulary.from_values(values)

    @staticmethod
    def build(transaction_columns, vocab: Vocabulary) -> "Manifest":
        rows = [(VENDOR, "key", None, None)]
        rows += [(c, "transaction", None, None) for c in transaction_columns]
        rows += [(c, "account", None, None) for c in ACCOUNT_NUMERICS]
        rows += [(e.column_name, "indicator", e.field, e.value)
                 for f in CATEGORY_FIELDS for e in vocab.of(f)]
        return Manifest(tuple((i, *r) for i, r in enumerate(rows, start=1)))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), MANIFEST_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        claim_output(spark, path)
        self.frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Manifest":
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(path).orderBy("position").collect()
        return Manifest(tuple((r.position, r.name, r.kind, r.field, r.category) for r in rows))


def align_features(features: DataFrame, manifest: Manifest, keep: tuple[str, ...] = (),
                   encoded_with: Vocabulary | None = None) -> DataFrame:
    """Conform ``features`` to ``manifest``: missing columns become INT 0,
    extra columns go, order is the manifest's; nulls stay null.

    Indicators correspond by field and exact category value in the vocabulary
    that ``features`` were encoded with, as one value can have different column
    names in two vocabularies. Without it all columns correspond by name.
    Columns named in ``keep`` (labels, hidden peer columns) are carried after
    the manifest columns when present.
    """
    present = set(features.columns)
    encoded = None if encoded_with is None else {(e.field, e.value): e.column_name for e in encoded_with.entries}
    cols = []
    for _, name, kind, field, category in manifest.rows:
        source = encoded.get((field, category)) if encoded is not None and kind == "indicator" else name
        cols.append((F.col(quoted(source)) if source in present else F.lit(0).cast("int")).alias(name))
    cols += [F.col(k) for k in keep if k in present]
    return features.select(*cols)


def feature_column_order(transaction_columns, vocab: Vocabulary) -> list[str]:
    return [VENDOR, *transaction_columns, *ACCOUNT_NUMERICS, *vocab.column_names()]


__all__ = [
    "Entry", "Vocabulary", "fit_vocabulary", "vocabulary_frame", "account_projection",
    "one_hot_accounts", "join_accounts", "attach_labels", "Manifest", "align_features",
    "feature_column_order", "quoted", "LABEL", "PEER_COLUMNS",
]
