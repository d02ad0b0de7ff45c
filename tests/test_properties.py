"""Property tests: generated text through the Spark rules equals plain Python, and results
do not depend on how rows are partitioned.

Generated texts and records here are made up for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ownerlens.functions.text import is_natural_person, name_clean, name_keep, share_normalize
from ownerlens.operators import extraction as ex
from ownerlens.session import read_table


ALPHABET = st.sampled_from(list("Max Mustermann,.%€EURgebäöüßÄÖÜ0123456789 \t\n -&*") +
                           ["EUR", "GmbH", " AG", "Anteil", "e.V.", "\u001f"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=14).map("".join), min_size=1, max_size=40)

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(TEXTS)
def test_name_clean_idempotent_without_trailing_comma(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(name_clean(F.col("t")).alias("c"))
    rows = once.select("c", name_clean(F.col("c")).alias("cc")).collect()
    for r in rows:
        if not r["c"].endswith(","):
            assert r["cc"] == r["c"]


def test_parse_does_not_depend_on_partitioning(spark, odd):
    ft = read_table(spark, odd, "filing_texts")
    one = sorted(map(tuple, ex.document_parse(ft.coalesce(1)).collect()))
    many = sorted(map(tuple, ex.document_parse(ft.repartition(7, "company_id")).collect()))
    assert one == many


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-50, 50)), min_size=1, max_size=60,
                unique=True), st.integers(1, 6))
def test_sequence_equals_sorted_positions(spark, rows, parts):
    from ownerlens.operators.sequence import with_sequence
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    got = sorted((r["a"], r["b"], r["n"]) for r in with_sequence(df, ["a", "b"], "n", 7).collect())
    assert got == [(a, b, i + 7) for i, (a, b) in enumerate(sorted(rows))]


CELLS = st.text(alphabet=st.sampled_from(list('ab Äß;,"\t\r\n x1')), max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(CELLS, min_size=3, max_size=3), min_size=1, max_size=8),
       st.sampled_from([";", ",", "\t"]))
def test_csv_round_trip(records, delimiter):
    """Records written by Python's csv writer read back exactly (made-up cell text)."""
    import csv
    import io

    from ownerlens.sources.lists import parse_csv_bytes

    header = ["Firma", "Ort", "ID"]
    buf = io.StringIO(newline="")
    w = csv.writer(buf, delimiter=delimiter, lineterminator="\r\n")
    w.writerow(header)
    w.writerows(records)
    data = buf.getvalue().encode("utf-8")
    sample = buf.getvalue()[:1024]
    if ";" not in sample and delimiter != ("," if "," in sample else "\t"):
        return  # the sniffing rule would pick another delimiter; not a round trip
    if ";" in sample and delimiter != ";":
        return
    want = [dict(zip(["firma", "ort", "id"], r)) for r in records]
    assert list(parse_csv_bytes(data)) == [(i, r, True) for i, r in enumerate(want)]


TOKENS = st.sampled_from([
    "Max", "Mustermann", "Erika", "Özlem", "Jürgen", "Große", "Ärger", "GmbH", "Holding",
    "Anteil", "Berlin", "Köln", ", ", ",", " ", "  ", "\n", "\r\n", "\xa0", "\x1c", "*",
    "* ", "01.02.1980", "1.", "2. ", "geb.", "geb. ", "50,00 %", "25.000 EUR", "12 €", "%",
    "Gesellschafterliste", "ü", "x",
])
DOCS = st.lists(st.lists(TOKENS, max_size=25).map("".join), min_size=1, max_size=25)


