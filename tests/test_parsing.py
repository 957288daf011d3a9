"""The value and flag parsers against plain Python versions on generated text."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from meterlake.operators.cleaning import clean_readings
from meterlake.schemas import RAW_READING

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
LIMIT = Decimal("99999999999.999")


def python_value(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        ctx.Emax = 10 ** 6
        ctx.Emin = -(10 ** 6)
        try:
            d = Decimal(t).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
    return None if abs(d) > LIMIT else d


def python_flag(text):
    return text is not None and text.strip(" ").lower() in ("true", "t", "yes", "y", "1")


def generated_texts(n=3000, seed=7):
    rng = random.Random(seed)
    pieces = ["0", "1", "2", "5", "9", "12", "0005", ".", ",", "-", "+", "e", "E", " ", "\t", "a",
              "NaN", "１", "e400", "e-5", "99999999999", "9995"]
    out = [None, "", " ", "1e400", "-0.0004", "99999999999.9995", "99999999999.9994", "1.2E2",
           "00012.5000", "+.5", "5.", "1e+2", "١٢", " 12.5 ", "12.5\n"]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))))
    return out


def test_values_match_python(spark):
    texts = generated_texts()
    t = dt.datetime(2025, 1, 1)
    rows = [(f"R{i}", "M", 20250101, t, x, "False", "False", "False", t) for i, x in enumerate(texts)]
    got = {r.reading_id: r.consumption_value
           for r in clean_readings(spark.createDataFrame(rows, RAW_READING)).collect()}
    for i, x in enumerate(texts):
        assert got[f"R{i}"] == python_value(x), repr(x)


def test_flags_match_python(spark):
    rng = random.Random(3)
    words = ["True", "true", " True", "TRUE ", "t", "T", "yes", "Y", "1", "False", "0", "no", "?", "",
             "tru", "1.0", "\ttrue", None]
    texts = [rng.choice(words) for _ in range(500)] + words
    t = dt.datetime(2025, 1, 1)
    rows = [(f"R{i}", "M", 20250101, t, "1", x, x, x, t) for i, x in enumerate(texts)]
    got = {r.reading_id: r for r in clean_readings(spark.createDataFrame(rows, RAW_READING)).collect()}
    for i, x in enumerate(texts):
        r = got[f"R{i}"]
        assert r.is_missing is python_flag(x) and r.is_anomaly is python_flag(x), repr(x)
        assert r.consumption_value == (None if python_flag(x) else Decimal("1.000"))
