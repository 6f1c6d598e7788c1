import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from landform.functions.dates import date_rejected, epoch_to_timestamp, parse_long_date, repair_date, repair_timestamp
from landform.functions.money import parse_money
from landform.operators.profile import classify


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_money(spark):
    values = ["198.000", "198.000,00", "000", "", None, "1500.00", "-522.072,45", "abc", "R$ 1.234,56", "1234,5",
              "1,234", "1.234.567", "59792.002398", "-", "0,00"]
    want = ["198000", "198000", "0", None, None, "1500.00", "-522072.45", "0", "1234.56", "1234.5", "1234",
            "1234567", "59792002398", "0", "0"]
    got = one_col(spark, values, parse_money)
    assert got == [None if w is None else Decimal(w) for w in want]


def test_repair_date_and_rejects(spark):
    values = ["31/02/2024", "1/04/2024", "19/05/2024 00:00:00", "2025-03-10 00:00:00 -0300", "15/03", None, "01/01/1800"]
    assert one_col(spark, values, repair_date) == [None, dt.date(2024, 4, 1), dt.date(2024, 5, 19), dt.date(2025, 3, 10),
                                                  None, None, None]
    assert one_col(spark, values, date_rejected) == [True, False, False, False, True, False, True]


def test_repair_timestamp(spark):
    values = ["25/12/2023 14:30:45", "12/25/2023 14:30:45", "32/12/2023 14:30:45", "2023-07-13 14:09:47 -0300",
              "2024-01-05T01:53:27Z", "1705143878000", "2024-01-01", "nonsense"]
    got = one_col(spark, values, repair_timestamp)
    assert got[0] == got[1] == dt.datetime(2023, 12, 25, 14, 30, 45)
    assert got[2] is None and got[7] is None
    assert got[3] == dt.datetime(2023, 7, 13, 14, 9, 47)
    assert got[4] == dt.datetime(2024, 1, 5, 1, 53, 27)
    assert got[5] == dt.datetime(2024, 1, 13, 11, 4, 38)
    assert got[6] == dt.datetime(2024, 1, 1)


def test_epochs_and_long_dates(spark):
    assert one_col(spark, ["1711341951000", "1711341951", "0", None, "abc"], epoch_to_timestamp) == [
        dt.datetime(2024, 3, 25, 4, 45, 51), dt.datetime(2024, 3, 25, 4, 45, 51), None, None, None]
    assert one_col(spark, ["Monday, March 3rd 2025, 2:30:00 pm BRT", "Monday March 3rd 2025", "nan", "Friday, May 1st 2026"],
                   parse_long_date) == [dt.date(2025, 3, 3), None, None, dt.date(2026, 5, 1)]


def test_cell_classes(spark):
    values = ["-456", "123.4567890", "1.5e10", "FALSE", "14:30:45", "2023-12-25", "2023-12-25T14:30:45",
              "America/Sao_Paulo", "-03:00", "14:30", "monday", "", None]
    want = ["integer", "numeric", "float", "boolean", "time", "date", "timestamp", "string", "string", "string",
            "string", None, None]
    assert one_col(spark, values, classify) == want
