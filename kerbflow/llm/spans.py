"""Column expressions that locate and replace spans of a text, from built-in functions alone.

Positions are code points counted from 0, with the end exclusive. Appending to an array and taking
a substring both cost as much as what comes before, so long lists are worked through in blocks.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
_CHUNK_SIZE = 256


def find_matches(text: Column, pattern: str) -> Column:
    """Each leftmost, non-overlapping match: ``start``, ``end``, ``value``, ``before``, ``after``.

    The last two are the neighbouring text, up to the next match or `CONTEXT_CHARS`.
    """

    def placed(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def described(passed: Column, value: Column, i: Column) -> Column:
            start = passed[i] + F.length(gaps[i])
            return F.struct(
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return _let(
            _running(lengths, add),
            lambda passed: F.transform(
                values, lambda value, i: described(passed, value, i)
            ),
        )

    def located(values: Column) -> Column:
        found = _let(F.split(text, pattern), lambda gaps: placed(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """The text with a marker for each of its ``spans``, which are sorted by ``start``.

    Spans that overlap share the marker of the first.
    """

    def step(span: Column, covered: Column) -> Column:
        return F.struct(
            covered.alias("resume"),
            (span["start"] - covered).alias("length"),
            F.when(span["start"] >= covered, marker(span))
            .otherwise("")
            .alias("marker"),
        )

    def written(block: Column) -> Column:
        origin = block[0]["resume"]
        last = F.element_at(block, -1)
        extent = last["resume"] + F.greatest(last["length"], F.lit(0)) - origin

        def piece(part: Column, step: Column) -> Column:
            kept = part.substr(step["resume"] - origin + 1, step["length"])
            return F.concat(kept, step["marker"])

        return _let(
            text.substr(origin + 1, extent),
            lambda part: F.array_join(
                F.transform(block, lambda step: piece(part, step)), ""
            ),
        )

    ends = F.transform(spans, lambda span: span["end"])
    steps = F.zip_with(spans, _running(ends, F.greatest), step)
    rest = F.substr(text, F.array_max(ends) + 1)
    rewritten = F.concat(
        F.array_join(F.transform(_chunk_array(steps), written), ""), rest
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _chunk_array(items: Column) -> Column:
    """A list that is not empty, cut into lists of `_BLOCK` items."""

    def cut(whole: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(whole), F.lit(_CHUNK_SIZE))
        return F.transform(firsts, lambda first: F.slice(whole, first, _CHUNK_SIZE))

    return _let(items, cut)


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, 0 combined with all the numbers before it."""

    def scan(items: Column, start: Column) -> Column:
        def extend(done: Column, item: Column) -> Column:
            return F.concat(done, F.array(combine(F.element_at(done, -1), item)))

        return F.slice(F.aggregate(items, F.array(start), extend), 1, F.size(items))

    def scan_all(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: combine(x, y))
        )
        return _let(
            scan(totals, F.lit(0)),
            lambda starts: F.flatten(
                F.transform(blocks, lambda block, i: scan(block, starts[i]))
            ),
        )

    return _let(_chunk_array(numbers), scan_all)
