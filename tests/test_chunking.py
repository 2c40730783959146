import re

from hypothesis import given, settings
from hypothesis import strategies as st

from supportlake.operators.chunking import chunk_documents

CASES = [
    ("", 1200, []),
    ("a\n## B\nb", 1200, ["a", "## B\nb"]),
    ("a\n### B\nb", 1200, ["a\n### B\nb"]),
    ("a\n##B", 1200, ["a\n##B"]),
    ("aaaa\n\nbbbb\n\ncc", 10, ["aaaa\n\nbbbb", "cc"]),
    ("aaaa\n\nbbbb\n\ncc", 9, ["aaaa", "bbbb\n\ncc"]),
    (" aaaaaaaaaaaa ", 10, [" aaaaaaaaaaaa "]),
    ("aaaaaaaaaaaa\n\n ", 10, ["aaaaaaaaaaaa", " "]),
    (None, 10, []),
    ("x\n##\u00a0Y\ny", 1200, ["x", "##\u00a0Y\ny"]),   # a no-break space is white space too
    ("का\n## ख\nग", 1200, ["का", "## ख\nग"]),
]


def _chunks(spark, text, max_chars):
    df = spark.createDataFrame([("D1", "t", "faq", text)], "doc_id string, doc_title string, doc_type string, content string")
    return [r.chunk for r in chunk_documents(df, max_chars).orderBy("position").collect()]


def test_hand_derived_cases(spark):
    for text, max_chars, expected in CASES:
        assert _chunks(spark, text, max_chars) == expected, (text, max_chars)


def test_ids_positions_and_no_python(spark):
    df = spark.createDataFrame([("D1", "t", "faq", "a\n## B\nb"), ("D2", None, None, "c")],
                               "doc_id string, doc_title string, doc_type string, content string")
    out = chunk_documents(df)
    rows = out.orderBy("doc_id", "position").collect()
    assert [(r.doc_id, r.position) for r in rows] == [("D1", 0), ("D1", 1), ("D2", 0)]
    assert all(re.fullmatch(rf"{r.doc_id}_[0-9a-f]{{16}}", r.chunk_id) for r in rows)
    assert len({r.chunk_id for r in rows}) == 3
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def _squeeze(s):
    return re.sub(r"\s", "", s)


PARTS = st.lists(st.sampled_from(["abc", "de f", "\n", "\n\n", "## h", " ", "xyzxyzxyz", "\u00a0", "क"]),
                 max_size=25)


@settings(max_examples=30, deadline=None)
@given(PARTS, st.integers(min_value=3, max_value=40))
def test_keeps_all_visible_text_in_order(spark, parts, max_chars):
    text = "".join(parts)
    chunks = _chunks(spark, text, max_chars)
    assert _squeeze("".join(chunks)) == _squeeze(text)
    assert all(c != "" for c in chunks)
