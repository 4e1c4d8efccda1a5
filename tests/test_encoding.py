import pytest
from pyspark.sql import functions as F

from refundguard.config import FeatureConfig
from refundguard.operators import encoding
from refundguard.operators.encoding import Manifest, Vocabulary
from refundguard.operators.features import transaction_features
from refundguard.plans import training
from refundguard.plans.sql import statement
from refundguard.session import work_dir
from tests.compare import assert_same_rows
from tests.ledgers import accounts, hand_ledger


@pytest.mark.parametrize("name,job", [
    ("category_vocabulary", training.category_vocabulary),
    ("account_projection", training.account_projection),
    ("training_population_profile", training.training_population_profile),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, job):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement(name))


def test_names_unique_ignoring_case():
    vocab = Vocabulary.from_values({"COMPANY_TYPE": ["venue", "Venue", "VENUE", "Venue "], "MEMBER_SEGMENT_ATV": []})
    names = [(e.value, e.column_name) for e in vocab.of("COMPANY_TYPE")]
    assert names == [("VENUE", "COMPANY_TYPE_VENUE"), ("Venue", "COMPANY_TYPE_Venue__2"),
                     ("Venue ", "COMPANY_TYPE_Venue "), ("venue", "COMPANY_TYPE_venue__3"),
                     (None, "COMPANY_TYPE_nan")]
    assert [e.column_name for e in vocab.of("MEMBER_SEGMENT_ATV")] == ["MEMBER_SEGMENT_ATV_nan"]


def test_vocabulary_table_equals_the_fitted_vocabulary(spark):
    types = ["venue", "Venue", "VENUE", "Venue ", "nan", None] + [f"t{i}" for i in range(3000)]
    acc = accounts(spark, [(i, i, t, "S", 1.0) for i, t in enumerate(types)])
    rows = [tuple(r) for r in encoding.vocabulary_frame(acc).orderBy("field", "position").collect()]
    fitted = encoding.fit_vocabulary(acc).entries
    assert rows == sorted((e.field, e.position, e.value, e.column_name) for e in fitted)


def test_one_hot_exactly_one_per_field(spark, odd):
    acc = training.TableFolder(spark, odd).accounts()
    vocab = encoding.fit_vocabulary(acc)
    hot = encoding.one_hot_accounts(acc, vocab)
    for field in ("COMPANY_TYPE", "MEMBER_SEGMENT_ATV"):
        total = sum(F.col(encoding.quoted(e.column_name)) for e in vocab.of(field))
        assert hot.where(total != 1).count() == 0
    assert hot.count() == acc.count()


def test_join_fans_out_and_keeps_nulls(spark):
    ledger = hand_ledger(spark)
    acc = accounts(spark, [(10, 1, "A", "S", 1.0), (11, 1, "A", "T", 2.0), (12, 3, None, "S", 3.0),
                           (13, 9, "B", "S", 4.0)])
    vocab = encoding.fit_vocabulary(acc)
    feats = transaction_features(ledger, FeatureConfig())
    joined = encoding.join_accounts(feats, acc, vocab)
    per_vendor = {r.COMPANY_ID: r["count"] for r in joined.groupBy("COMPANY_ID").count().collect()}
    assert per_vendor == {1: 2, 2: 1, 3: 1}
    v2 = joined.where("COMPANY_ID = 2").first()
    assert v2.MONTHS_AGE is None and v2["COMPANY_TYPE_A"] is None and v2["COMPANY_TYPE_nan"] is None
    v3 = joined.where("COMPANY_ID = 3").first()
    assert v3["COMPANY_TYPE_nan"] == 1 and v3["COMPANY_TYPE_A"] == 0


def test_align_fills_zero_and_drops_extras(spark):
    acc = accounts(spark, [(10, 1, "A", "S", 1.0), (12, 3, "C", "S", 3.0)])
    feats = transaction_features(hand_ledger(spark), FeatureConfig())
    manifest = Manifest.build(FeatureConfig().feature_columns(),
                              Vocabulary.from_values({"COMPANY_TYPE": ["A", "B"], "MEMBER_SEGMENT_ATV": ["S"]}))
    encoded = encoding.join_accounts(feats, acc, encoding.fit_vocabulary(acc))
    aligned = encoding.align_features(encoded, manifest)
    assert aligned.columns == manifest.names
    assert "COMPANY_TYPE_C" not in aligned.columns
    assert {r.COMPANY_TYPE_B for r in aligned.collect()} == {0}
    rows = {r.COMPANY_ID: r for r in aligned.collect()}
    assert rows[2].COMPANY_TYPE_A is None and rows[2].MONTHS_AGE is None


def test_manifest_round_trip(spark, sf001):
    path = f"{work_dir(spark, 'test_manifest')}/m"
    vocab = encoding.fit_vocabulary(training.TableFolder(spark, sf001).accounts())
    manifest = Manifest.build(FeatureConfig().feature_columns(), vocab)
    manifest.save(spark, path)
    loaded = Manifest.load(spark, path)
    assert loaded == manifest and loaded.vocabulary() == vocab
    kinds = [r[2] for r in loaded.rows]
    assert kinds[0] == "key" and kinds.count("transaction") == 33 and kinds.count("account") == 4


def test_training_table_columns_and_rows(spark, sf001):
    table = training.training_table(spark, sf001)
    vocab = encoding.fit_vocabulary(training.TableFolder(spark, sf001).accounts())
    expected = encoding.feature_column_order(FeatureConfig().feature_columns(), vocab) + ["refund_flag"]
    assert table.columns == expected
    assert table.where("refund_flag IS NULL").count() == 0
    assert table.where("recent_txns IS NOT NULL").count() == 0
    assert table.agg(F.min("days_since_last_txn")).first()[0] >= 335
    compact = training.compact_training_table(spark, sf001)
    assert compact.count() == table.count() and len(compact.columns) == len(table.columns) - 16


def test_scoring_table_anchor(spark, sf001):
    score = training.scoring_table(spark, sf001)
    assert score.agg(F.min("days_since_last_txn")).first()[0] == 0
    assert score.where("recent_txns IS NOT NULL").count() > 0


def test_alignment_follows_categories_not_names(spark):
    """'tutor' is COMPANY_TYPE_tutor__3 beside 'TUTOR' and 'Tutor', and __2 without one of them."""
    acc = accounts(spark, [(i, i, t, None, 1.0) for i, t in enumerate(["TUTOR", "Tutor", "tutor", None])])
    manifest = Manifest.build([], encoding.fit_vocabulary(acc.where("company_type IS DISTINCT FROM 'Tutor'")))
    encoded_with = encoding.fit_vocabulary(acc.where("company_type IS DISTINCT FROM 'TUTOR'"))
    features = acc.select(F.col("company_id").alias("COMPANY_ID"))
    rows = encoding.align_features(encoding.join_accounts(features, acc, encoded_with), manifest, encoded_with=encoded_with)
    named = {e.value: e.column_name for e in manifest.vocabulary().of("COMPANY_TYPE")}
    found = {r["COMPANY_ID"]: [r[named[v]] for v in ("TUTOR", "tutor", None)] for r in rows.collect()}
    assert rows.columns == manifest.names
    assert found == {0: [0, 0, 0], 1: [0, 0, 0], 2: [0, 1, 0], 3: [0, 0, 1]}
