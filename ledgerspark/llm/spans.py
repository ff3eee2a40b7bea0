"""Find and replace text spans with built-in Spark expressions. Offsets are in code points and end-exclusive."""

from collections.abc import Callable, Mapping
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT_CHARS = 40
_SCAN_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches (``values``) and the ``gaps`` around them, or null if none."""
    gaps = F.split(text, pattern).alias("gaps")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0, F.struct(values.alias("values"), gaps)
        ),
    )


def locate_spans(matches_by_kind: Mapping[str, Column]) -> Column:
    """Convert :func:`matches` results to spans: ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    Spark does not return match offsets, so they are computed as a cumulative sum of gap and value lengths.
    """

    def build_spans(entry: Column) -> Column:
        values = entry["found"]["values"]
        gaps = entry["found"]["gaps"]
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(segment_lengths, add),
            lambda end, i: F.struct(
                entry["kind"].alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                F.substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    entries = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), column.alias("found"))
            for kind, column in matches_by_kind.items()
        )
    )
    return F.flatten(
        F.transform(
            F.filter(entries, lambda entry: entry["found"].isNotNull()), build_spans
        )
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[KIND]``. ``spans`` must be sorted by start offset and may overlap."""

    def rebuild_text(parts: Column) -> Column:
        chars = parts["letters"]
        max_ends = parts["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            segment = F.transform(F.sequence(start, end - 1), lambda pos: chars[pos])
            return F.when(start < end, F.array_join(segment, "")).otherwise("")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), tag),
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat(
            F.array_join(F.transform(parts["spans"], render_gap_and_tag), ""), suffix
        )

    def redact(bound_spans: Column) -> Column:
        running_max_ends = _prefix_scan(bound_spans["end"], F.greatest)
        parts = F.struct(
            bound_spans.alias("spans"),
            F.regexp_extract_all(text, F.lit("(?s)."), 0).alias("letters"),
            F.concat(F.array(F.lit(0)), running_max_ends).alias("covered"),
        )
        return F.when(F.size(bound_spans) > 0, let(parts, rebuild_text)).otherwise(text)

    return let(spans, redact)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive scan of a non-empty array, starting from 0. Chunking keeps texts with many spans fast."""

    def fold(values: Column, length: Column | int, initial: Column) -> Column:
        return F.aggregate(
            F.slice(values, 1, length), initial, lambda acc, x: combine(acc, x)
        )

    def split_chunks(values: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_CHUNK_SIZE)),
            lambda start: F.slice(values, start, _SCAN_CHUNK_SIZE),
        )

    def scan_chunks(chunks: Column) -> Column:
        carries = let(
            F.transform(chunks, lambda chunk: fold(chunk, _SCAN_CHUNK_SIZE, F.lit(0))),
            lambda totals: F.transform(totals, lambda _, i: fold(totals, i, F.lit(0))),
        )
        return F.zip_with(
            chunks,
            carries,
            lambda chunk, carry: F.transform(
                chunk, lambda _, i: fold(chunk, i + 1, carry)
            ),
        )

    return F.flatten(let(let(numbers, split_chunks), scan_chunks))
