"""Lenient conversions agree with their SQL restatement on odd text."""

from __future__ import annotations

import random

import duckdb

from salegrain.functions.parsing import parse_date, parse_decimal, parse_integer, parse_price
from salegrain.plans.reference_sql import _date, _dec, _int

# Made-up raw values for the test: plausible and broken numerals and dates.
FIXED = ["150000", "150000,50", "150000.50", "n/a", "NC", "", " 12", "12 ", "12d", "1e2",
         "-3.5", "+7", ".5", "5.", "3.0", "2.5", "-2.5", "1.2.3", "1,234.5", "NaN", "Infinity",
         "99999999999", "2023-02-31", "2023/02/14", "2023-2-5", "2021", "2021-01", "2024-02-29",
         "2023-02-29", "2023-13-01", "2023-00-10", "20230214", "2023-02-14T10:00", None]


def _random_texts(n: int, seed: int = 11) -> list[str | None]:
    rng = random.Random(seed)
    alphabet = "0123456789..,,--//+e x"
    out = []
    for _ in range(n):
        size = rng.randint(0, 12)
        out.append("".join(rng.choice(alphabet) for _ in range(size)))
    return out


def test_conversions_match_sql(spark):
    texts = FIXED + _random_texts(400)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_decimal("t").alias("d"), parse_price("t").alias("p"),
                    parse_integer("t").alias("i"), parse_date("t").alias("dt")).collect()
    con = duckdb.connect()
    con.execute("CREATE TABLE x (t VARCHAR)")
    con.executemany("INSERT INTO x VALUES (?)", [(t,) for t in texts])
    expected = con.sql(f"""
        SELECT t, {_dec('t')} AS d, {_dec("replace(t, ',', '.')")} AS p, {_int('t')} AS i,
               {_date('t')} AS dt FROM x""").fetchall()
    by_text = {}
    for row in expected:
        by_text.setdefault(row[0], row)
    for row in got:
        assert tuple(row) == by_text[row.t], (tuple(row), by_text[row.t])
