"""Silver cleaning: timestamp typing, survivor choice and quality flags."""

import datetime as dt

from pyspark.sql import functions as F

from builders import CLOCK, LOAD_1, LOAD_2, bronze, inv, txn
from tillroll.functions.columns import db2_timestamp
from tillroll.plans.clean import clean


def _ts(spark, text):
    return spark.createDataFrame([(text,)], "s string").select(db2_timestamp(F.col("s")).alias("t")).first()["t"]


def test_db2_timestamps(spark):
    assert _ts(spark, "2026-04-01-04.17.41.503611") == dt.datetime(2026, 4, 1, 4, 17, 41, 503611)
    assert _ts(spark, "junk") is None
    assert _ts(spark, "2026-04-01 04:17:41.503611") is None
    assert _ts(spark, "2026-02-30-04.17.41.503611") is None
    assert _ts(spark, "2026-04-01-04.17.41.5036") is None
    assert _ts(spark, None) is None


def test_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        assert _ts(spark, "2026-03-29-02.17.28.988325") == dt.datetime(2026, 3, 29, 2, 17, 28, 988325)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_latest_load_wins_then_later_file(spark):
    rows = [
        txn(qty=1, load=LOAD_1),
        txn(qty=2, load=LOAD_2, source="a.csv"),
        txn(qty=3, load=LOAD_2, source="b.csv"),
    ]
    out = clean(bronze(spark, "transactions", rows), "transactions", CLOCK).collect()
    assert len(out) == 1 and out[0].quantity_sold == 3 and out[0]._source_file == "b.csv"


def test_null_keys_group_together_and_flags(spark):
    rows = [
        txn(tid=None, line=1, qty=-1, amount=None, load=LOAD_1),
        txn(tid=None, line=1, qty=5, amount=-3.0, load=LOAD_2),
        txn(tid="T2", line=1, sku=None, store=None),
    ]
    out = {r.transaction_id: r for r in clean(bronze(spark, "transactions", rows), "transactions", CLOCK).collect()}
    assert len(out) == 2
    null_key = out[None]
    assert null_key.quantity_sold == 5
    assert (null_key.dq_transaction_id, null_key.dq_quantity, null_key.dq_amount) == ("FAIL", "PASS", "FAIL")
    t2 = out["T2"]
    assert (t2.dq_sku_id, t2.dq_store_id, t2.dq_transaction_id) == ("FAIL", "FAIL", "PASS")
    assert null_key._staged_at == CLOCK


def test_onhand_flag_lets_null_pass(spark):
    rows = [inv(sku=f"S{i}", onhand=v) for i, v in enumerate([-1, 0, 4, 5, None])]
    out = {r.sku_id: r.dq_onhand_qty for r in clean(bronze(spark, "inventory", rows), "inventory", CLOCK).collect()}
    assert [out[f"S{i}"] for i in range(5)] == ["FAIL", "PASS", "PASS", "PASS", "PASS"]


def test_text_is_kept_as_loaded(spark):
    rows = [txn(channel_desc="ECOMMERCE ", price_status="  Promo")]
    out = clean(bronze(spark, "transactions", rows), "transactions", CLOCK).first()
    assert out.channel_desc == "ECOMMERCE " and out.price_status == "  Promo"


def test_business_time_crosses_midnight():
    from tillroll.session import business_time

    assert business_time(dt.datetime(2026, 7, 20, 18, 30)).date() == dt.date(2026, 7, 21)


def test_business_time_column(spark):
    from tillroll.functions.columns import utc_to_business

    df = spark.createDataFrame([(dt.datetime(2026, 7, 20, 18, 30),)], "t timestamp_ntz")
    assert df.select(utc_to_business("t", "Asia/Kolkata").alias("b")).first()["b"] == dt.datetime(2026, 7, 21, 0, 0)


def test_corrections_count_versions_not_repeats(spark):
    from tillroll.plans.checks import transaction_corrections

    rows = [
        txn(tid="R", qty=1, load=LOAD_1), txn(tid="R", qty=1, load=LOAD_1),  # a repeated row only
        txn(tid="Q", qty=1, load=LOAD_1), txn(tid="Q", qty=None, load=LOAD_2),  # quantity to NULL
        txn(tid="M", day=dt.date(2026, 6, 1), load=LOAD_1), txn(tid="M", day=dt.date(2026, 6, 3), load=LOAD_2),
    ]
    bronze_df = bronze(spark, "transactions", rows)
    out = {r.transaction_id: r for r in transaction_corrections(bronze_df, clean(bronze_df, "transactions", CLOCK)).collect()}
    assert sorted(out) == ["M", "Q"]
    assert (out["Q"].versions, out["Q"].quantity_changed, out["Q"].date_changed, out["Q"].final_quantity) == (2, True, False, None)
    assert (out["M"].date_changed, out["M"].quantity_changed, out["M"].final_date) == (True, False, dt.date(2026, 6, 3))
