"""Spans found in texts: an Arrow column of them, and digests of that column.

A span is a struct of ``kind``, ``start`` and ``end`` (code points, end
exclusive), ``base`` (found by a fixed pattern rather than added by a model or
a second look) and ``score`` between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int, bool, float]

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean,score:double>>"


def spans_column(text: Column, find: Callable[[str], Iterable[Span]]) -> Column:
    """``find`` applied to every whole text; a NULL text has no spans."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        offsets, rows = [0], []
        for value in texts:
            if value.is_valid:
                rows.extend(find(value.as_py()))
            offsets.append(len(rows))
        kinds, starts, ends, base, scores = zip(*rows) if rows else ((), (), (), (), ())
        items = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
             pa.array(base, pa.bool_()), pa.array(scores, pa.float64())],
            names=["kind", "start", "end", "base", "score"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)

    return found(text)


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kind(base_spans(spans), kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_sha256(spans: Column) -> Column:
    return F.sha2(spans_text(spans), 256)


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets.

    Of overlapping spans the one that starts first (then the longer) names the
    mask, which covers all of them.
    """
    out, done = [], 0
    for kind, start, end, _, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(out) + text[done:]
