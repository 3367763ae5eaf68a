import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import columns as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sale_dates_are_strict(spark):
    texts = ["3/7/2021", "03/07/2021", "2/29/2020", "2/29/2021", "2/30/2021", "3/7/21", "3/7/2021 x",
             " 3/7/2021", "2021-03-07", "13/1/2022", "6/15/2O23", "", None]
    got = _one(spark, C.parse_sale_date, texts)
    assert got[:3] == [dt.date(2021, 3, 7), dt.date(2021, 3, 7), dt.date(2020, 2, 29)]
    assert got[3:] == [None] * 10


def test_hire_dates_need_capitalised_abbreviation(spark):
    texts = ["Jan 01 2018", "Jan 1 2018", "Feb 30 2019", "March 04 2019", "Sept 04 2019", "jan 01 2018",
             "JAN 01 2018", "2019-03-04", "04/03/2019", "", None]
    got = _one(spark, C.parse_hire_date, texts)
    assert got[:2] == [dt.date(2018, 1, 1), dt.date(2018, 1, 1)]
    assert got[2:] == [None] * 9


def test_money_text(spark):
    texts = ["2", "2.5", "2.50", "1.095", "NA", "", None, "-1", "1e3", "٣.٥"]
    assert _one(spark, C.parse_unit_cost, texts) == [Decimal("2.00"), Decimal("2.50"), Decimal("2.50")] + [None] * 7
    assert _one(spark, C.impute_unit_cost, texts)[3:7] == [None, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]
    assert _one(spark, C.cost_is_bad, texts) == [False, False, False, True, False, False, False, True, True, True]


def test_mean_rounds_once_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", Decimal("0.01")), ("a", Decimal("0.02")), ("b", Decimal("-0.01")), ("b", Decimal("-0.02")),
         ("c", Decimal("0.01")), ("c", Decimal("0.01")), ("c", Decimal("0.02"))],
        "k string, v decimal(18,2)",
    )
    got = dict(df.groupBy("k").agg(C.mean_to_cents(F.sum("v"), F.count("v")).alias("m")).collect())
    assert got == {"a": Decimal("0.02"), "b": Decimal("-0.02"), "c": Decimal("0.01")}


def test_line_total_is_exact_above_hundred_million(spark):
    df = spark.createDataFrame([(9_000_000, Decimal("39.99"))], "q long, c decimal(12,2)")
    assert df.select(C.line_total("q", "c")).first()[0] == Decimal("359910000.00")


def test_quarters_and_names(spark):
    months = _one(spark, C.quarter_of_month, [1, 3, 4, 6, 7, 9, 10, 12, 0, 13, None], "int")
    assert months == ["Q1", "Q1", "Q2", "Q2", "Q3", "Q3", "Q4", "Q4", None, None, None]
    dates = _one(spark, C.quarter_of_date, [dt.date(2020, 2, 29), dt.date(2021, 3, 31), dt.date(2021, 4, 1),
                                             dt.date(2021, 12, 31), None], "date")
    assert dates == ["Q1", "Q1", "Q2", "Q4", None]
    df = spark.createDataFrame([("Ana", "van der Berg"), ("Ana", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(C.rep_display_name("a", "b")).collect()] == ["Ana van der Berg", "Ana ", " "]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 3, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(C.utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_line_place_keeps_load_order_and_both_numbers(spark):
    places = [(-1, 5), (1, -(2**63)), (1, 0), (1, 2**63 - 1), (2, 1), (10**12, 7)]
    rows = spark.createDataFrame(places, "file_rank long, line_no long").withColumn("place", C.line_place())
    assert [tuple(r) for r in rows.orderBy("place").select(*C.place_parts("place")).collect()] == places
