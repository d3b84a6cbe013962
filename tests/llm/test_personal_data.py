"""Personal data: certain spans against plain regular expressions, and learned ones. All data is made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from stagelens.llm.personal_data import certain_spans, find_spans, learn_spans, luhn, spans_of

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab1.9-_@@ é2+", k=rng.randrange(60))) for _ in range(20_000)]
    texts += ["a" * 2000 + "@b.c", "x@y@z.com_q@r.s", "1" * 5000 + ".1.1.1", "@a.b", "0001.2.3.4"]
    for text in texts:
        found = certain_spans(text)
        assert [s[1:3] for s in found if s.kind == "email"] == [m.span() for m in EMAIL.finditer(text)], text
        plain = [m.span() for m in IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p) < 999 for p in m[0].split("."))]
        assert [s[1:3] for s in found if s.kind == "ip"] == plain, text


def test_checks_of_numbers():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    found = certain_spans("é 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999, +12")
    assert [tuple(s) for s in found] == [("card", 2, 21, True), ("phone", 41, 58, True)]


def test_doubtful_spans_are_learned_without_labels(spark):
    rows = [f"call us: phone 0{i % 7 + 2}5 555 {1000 + i}" for i in range(60)]
    rows += [f"released on 2024-0{i % 9 + 1}-11, order 12345{i:03}" for i in range(80)]
    rows += [f"mail me: ann{i} (at) example (dot) org" for i in range(30)]
    docs = spark.createDataFrame([(t,) for t in [*rows, None, ""]], "text string")
    model = learn_spans(docs)
    assert [s.kind for s in find_spans("my phone is 035 555 7777 ok", model, 0.8)] == ["phone"]
    assert [s.kind for s in find_spans("mail: bob [at] example [dot] org", model, 0.8)] == ["email"]
    assert find_spans("released on 2023-05-12, order 99999123", model, 0.8) == []
    shared = spark.sparkContext.broadcast(model)
    sizes = [r.n for r in docs.select(F.size(spans_of(F.col("text"), shared)).alias("n")).collect()]
    assert sizes[-2:] == [0, 0] and np.mean(sizes[:60]) > 0.9


def test_no_texts(spark):
    assert find_spans("035 555 7777", learn_spans(spark.createDataFrame([], "text string")), 0.8) == []
