"""Splitting knowledge-base documents into passages, entirely with JVM expressions.

Rules (lengths in code points, ``max_chars`` 1,200 by default):

1. Cut before each LF that is followed by ``##`` and a white-space character;
   that LF is dropped and the heading stays with its section.
2. A section of at most ``max_chars`` is one chunk, stripped.
3. A longer section is split at each blank line (LF LF) into paragraphs and
   packed in order: if ``len(buffer) + len(paragraph) + 2 <= max_chars`` the
   buffer becomes ``buffer + LF LF + paragraph``, stripped; otherwise a
   non-empty buffer is emitted and the buffer restarts as the paragraph,
   unstripped. The last non-empty buffer is emitted.
4. Empty chunks are dropped; an oversized paragraph stays whole.

The packing is sequential, so it is a left fold (``aggregate``) over each
section's paragraphs; no Python runs per row and every document is chunked
in the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlake.functions.text import WHITESPACE_CLASS

MAX_CHARS = 1200


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '')"


def chunk_expression(text_col: str, max_chars: int = MAX_CHARS) -> str:
    """SQL expression giving the array of chunks of ``text_col``."""
    cut = f"\\n(?={'##'}{WHITESPACE_CLASS})"
    pack = f"""
      aggregate(split(s, '\\n\\n', -1),
                named_struct('chunks', cast(array() as array<string>), 'buf', ''),
                (acc, p) -> CASE
                  WHEN length(acc.buf) + length(p) + 2 <= {max_chars}
                    THEN named_struct('chunks', acc.chunks, 'buf', {_strip_sql("concat(acc.buf, '\\n\\n', p)")})
                  ELSE named_struct('chunks',
                                    CASE WHEN length(acc.buf) > 0 THEN concat(acc.chunks, array(acc.buf))
                                         ELSE acc.chunks END,
                                    'buf', p) END,
                acc -> CASE WHEN length(acc.buf) > 0 THEN concat(acc.chunks, array(acc.buf))
                            ELSE acc.chunks END)"""
    per_section = f"""
      CASE WHEN length(s) <= {max_chars} THEN array({_strip_sql('s')}) ELSE {pack} END"""
    return f"""
      filter(flatten(transform(split({text_col}, '{cut}', -1), s -> {per_section})),
             c -> length(c) > 0)"""


def chunk_documents(docs: DataFrame, max_chars: int = MAX_CHARS) -> DataFrame:
    """One row per chunk: ``chunk_id, doc_id, position, doc_title, doc_type, chunk``.

    ``chunk_id`` is the doc_id, ``_`` and 16 hex digits of SHA-256 over the
    doc_id, the text and how many equal passages the document has before it. So a
    passage keeps its id across runs, also when others come or go around it.
    """
    cut = docs.select("doc_id", "doc_title", "doc_type", F.expr(chunk_expression("content", max_chars)).alias("chunks"))
    before = F.when(F.size(F.array_distinct("chunks")) == F.size("chunks"), F.array_repeat(F.lit(0), F.size("chunks"))).otherwise(
        F.transform("chunks", lambda c, i: F.size(F.filter(F.slice("chunks", 1, i), lambda other: other == c))))
    exploded = (cut.select("doc_id", "doc_title", "doc_type", F.posexplode(F.arrays_zip(F.col("chunks"), before.alias("before")))
                           .alias("position", "c"))
                .select("doc_id", "doc_title", "doc_type", "position", F.col("c.chunks").alias("chunk"), F.col("c.before").alias("before")))
    chunk_id = F.concat(F.col("doc_id"), F.lit("_"),
                        F.substring(F.sha2(F.concat_ws("\u0001", F.col("doc_id"), F.col("before").cast("string"),
                                                       F.col("chunk")), 256), 1, 16))
    return exploded.select(chunk_id.alias("chunk_id"), "doc_id", F.col("position").cast("int").alias("position"),
                           "doc_title", "doc_type", "chunk")
