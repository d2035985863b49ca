"""Find regex matches with their offsets, and report them as spans or mask them.

Everything runs as array expressions within each document's row, so no shuffle is needed.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import bind

CONTEXT_CHARS = 32
# Position and pattern fields of a match. Spans are sorted by these fields, in this order.
SPAN_FIELDS = ("start", "pattern_no", "end", "kind", "certain")


class SpanPattern(NamedTuple):
    """A pattern for one kind of span.

    A match that fails ``check`` is dropped, and the search resumes after it. Matches of a
    ``certain`` pattern are always reported; other matches are only candidates. ``needs`` is a cheap
    prefilter regex for something every match contains, which lets most texts skip the full search.
    """

    kind: str
    regex: str
    check: Callable[[Column], Column] = lambda match: F.lit(True)
    certain: bool = False
    needs: str = ""


def find_matches(text: Column, patterns: Sequence[SpanPattern]) -> Column:
    """Find the leftmost, non-overlapping matches of each pattern in a non-null text.

    Each match has the ``SPAN_FIELDS``, with ``start`` and ``end`` in code points, the ``match``
    text, and a short context ``before`` and ``after`` it. Offsets are cumulative sums of match and
    gap lengths, which avoids rescanning the text for each match.
    """
    prefilters = sorted({pattern.needs for pattern in patterns})

    def search_patterns(prefilter_hits: Column) -> Column:
        per_pattern = [
            F.when(
                prefilter_hits[prefilters.index(pattern.needs)],
                _search_pattern(text, pattern_no, pattern),
            )
            for pattern_no, pattern in enumerate(patterns)
        ]
        return F.array_compact(F.array(per_pattern))

    search_results = bind(
        F.array([text.rlike(regex) for regex in prefilters]), search_patterns
    )
    return F.flatten(F.transform(search_results, _locate_matches))


def to_spans(matches: Column, *extra_fields: str) -> Column:
    """Convert matches to spans sorted by start and pattern, including any ``extra_fields``.

    Candidates contained in another match are dropped.
    """

    def build_span(match: Column) -> Column:
        return F.struct(
            *[match[name].alias(name) for name in (*SPAN_FIELDS, *extra_fields)]
        )

    filtered = F.filter(
        _with_covered_end(matches),
        lambda match: match["certain"] | _extends_coverage(match),
    )
    sorted_spans = F.sort_array(F.transform(filtered, build_span))
    return F.transform(sorted_spans, lambda span: span.dropFields("pattern_no"))


def mask_matches(text: Column, matches: Column) -> Column:
    """Replace each match in the text with ``[KIND]``, or return null if there are no matches.

    Overlapping matches share the first one's marker.
    """

    def build_masked_text(characters: Column, spans: Column) -> Column:
        def build_segment(span: Column) -> Column:
            gap = span["start"] - span["covered_to"]
            unmasked = F.array_join(
                F.slice(characters, span["covered_to"] + 1, gap), ""
            )
            return F.when(
                gap >= 0, F.concat(unmasked, F.format_string("[%S]", span["kind"]))
            )

        prefix = F.array_join(F.transform(spans, build_segment), "")
        return F.concat(prefix, F.substr(text, F.element_at(spans, -1)["end"] + 1))

    def mask_spans(spans: Column) -> Column:
        # Slice a character array, since each substring call would rescan the text from the start.
        masked = bind(
            F.split(text, ""), lambda characters: build_masked_text(characters, spans)
        )
        return F.when(F.size(spans) > 0, masked)

    return bind(F.filter(_with_covered_end(matches), _extends_coverage), mask_spans)


def _search_pattern(text: Column, pattern_no: int, pattern: SpanPattern) -> Column:
    """Return one pattern's matches (``found``), ``passed`` flags and ``gaps``; null if no match."""

    def build_result(matches: Column) -> Column:
        search = F.struct(
            F.lit(pattern_no).alias("pattern_no"),
            F.lit(pattern.kind).alias("kind"),
            F.lit(pattern.certain).alias("certain"),
            matches.alias("found"),
            F.transform(matches, pattern.check).alias("passed"),
            F.split(text, pattern.regex).alias("gaps"),
        )
        return F.when(F.size(matches) > 0, search)

    return bind(F.regexp_extract_all(text, F.lit(pattern.regex), 0), build_result)


def _locate_matches(search: Column) -> Column:
    matches, gaps = search["found"], search["gaps"]

    def build_match(end: Column, index: Column) -> Column:
        match = F.struct(
            *[search[name].alias(name) for name in ("pattern_no", "kind", "certain")],
            (end - F.length(matches[index])).alias("start"),
            end.alias("end"),
            matches[index].alias("match"),
            F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )
        return F.when(search["passed"][index], match)

    segment_lengths = F.transform(
        matches, lambda match, index: F.length(gaps[index]) + F.length(match)
    )
    return F.array_compact(
        F.transform(_prefix_scan(segment_lengths, operator.add), build_match)
    )


def _with_covered_end(matches: Column) -> Column:
    """Sort matches by start, longest first, and add ``covered_to``, the maximum preceding end."""

    def add_sort_key(match: Column) -> Column:
        sort_key = F.array(match["start"], -match["end"], match["pattern_no"])
        return F.struct(sort_key.alias("rank"), match.alias("match"))

    def add_covered_to(sorted_matches: Column) -> Column:
        max_ends = F.array_prepend(_prefix_scan(sorted_matches["end"], F.greatest), 0)
        previous_max_ends = F.slice(max_ends, 1, F.size(sorted_matches))
        return F.zip_with(
            sorted_matches,
            previous_max_ends,
            lambda match, end: match.withField("covered_to", end),
        )

    return bind(
        F.sort_array(F.transform(matches, add_sort_key))["match"], add_covered_to
    )


def _extends_coverage(match: Column) -> Column:
    return match["end"] > match["covered_to"]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative numbers.

    Appending to an array would copy it for every element. Instead, each pass doubles the range
    that each element aggregates, so n elements take about log2(n) passes.
    """

    def run_pass(acc: Column, pass_no: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = F.get(
                acc, index - F.call_function("shiftleft", F.lit(1), pass_no)
            )
            return combine(value, F.coalesce(previous, F.lit(0)))

        return F.transform(acc, combine_with_previous)

    def run_all_passes(initial: Column) -> Column:
        last_pass = F.log2(F.size(initial) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_pass), initial, run_pass)

    return bind(values, run_all_passes)
