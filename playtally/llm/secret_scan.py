"""Detect and mask credentials in text.

Three regex rules match well-known formats. Other keys are detected by their randomness: every
long run of key characters is scored by a `SecretModel`. Scanning and masking are each a single
row-level column expression, so they need no shuffle or Python UDF.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from playtally.llm.expressions import let, prefix_scan, sanitize_text
from playtally.llm.secret_model import SecretModel

# Kind: (pattern, secret's capture group, minimum secret length). The group must end the match.
BASE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
MODEL_KIND = "random"
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"

# In nats: a candidate must be about 400x more likely under the random chain than the ordinary one.
MIN_LOG_RATIO = 6.0

MASK = "[SECRET]"

_WIDE_ENCODING = "UTF-32"
_WIDE_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Return `spans`, an array of (`kind`, `start`, `end`), for each (`doc_id`, `text`) row.

    Offsets are 0-based code point positions with an exclusive end. Spans are sorted by start, then
    in `BASE_RULES` order, with model detections last. Spans from different patterns may overlap;
    the model only adds spans they do not already cover. Null or empty text has no spans, duplicate
    rows are preserved, and empty input returns an empty result.

    An assignment's span covers its value. With `whole_matches`, it starts at the key name instead.
    """
    spans = let(
        sanitize_text(),
        lambda text: find_secret_spans(text, model, min_log_ratio, whole_matches),
    )
    return docs.select("doc_id", spans.alias("spans"))


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    mask: str = MASK,
) -> DataFrame:
    """Replace each group of overlapping secret spans in `text` with a single mask.

    All rows and columns are preserved. Null text and text without secrets are unchanged.
    """

    def mask_text(text: Column) -> Column:
        return let(
            find_secret_spans(text, model, min_log_ratio),
            lambda spans: when(
                size(spans) > 0, array_join(_text_outside_spans(text, spans), mask)
            ),
        )

    return docs.withColumn("text", coalesce(let(sanitize_text(), mask_text), "text"))


def find_secret_spans(
    text: Column,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> Column:
    """Return the secret spans in non-null text. See `scan_secrets` for the format."""
    rules = [
        (
            kind,
            pattern,
            group,
            lambda value, min_length=min_length: length(value) >= min_length,
        )
        for kind, (pattern, group, min_length) in BASE_RULES.items()
    ]
    rules.append(
        (
            MODEL_KIND,
            CANDIDATE_PATTERN,
            0,
            lambda value: model.score(value) > min_log_ratio,
        )
    )
    all_spans = concat(
        *(
            _find_match_spans(text, rule_index, *rule, whole_matches)
            for rule_index, rule in enumerate(rules)
        )
    )

    def drop_covered_model_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["kind"] != MODEL_KIND)
                | (span["end"] > get(max_ends, i)),
            )

        return let(_running_max_end(spans), filter_spans)

    return transform(
        let(sort_array(all_spans), drop_covered_model_spans), _public_fields
    )


def _find_match_spans(
    text: Column,
    rule_index: int,
    kind: str,
    pattern: str,
    group: int,
    is_secret: Callable,
    whole_matches: bool,
) -> Column:
    """Return spans of matches passing `is_secret`, located by cumulative match and gap lengths."""

    def build_span(value: Column, end: Column) -> Column:
        start = (end - length(value)).alias("start")
        rule_fields = lit(rule_index).alias("order"), lit(kind).alias("kind")
        return when(value.isNotNull(), struct(start, *rule_fields, end.alias("end")))

    def extract_secret(match: Column) -> Column:
        value = regexp_extract(match, pattern, group) if group else match
        return when(is_secret(value), match if whole_matches else value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        end_offsets = prefix_scan(segment_lengths, lambda x, acc: x + acc)
        return let(
            transform(matches, extract_secret),
            lambda values: when(
                exists(values, lambda value: value.isNotNull()),
                array_compact(zip_with(values, end_offsets, build_span)),
            ).otherwise(array()),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _public_fields(span: Column) -> Column:
    return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset over the first 0, 1, ... n sorted spans."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after sorted spans.

    Segments are sliced from a fixed-width encoding, because each substring of a string would scan
    from the start. The decoder strips one byte order mark, so one is prepended to each segment.
    """

    def extract_segments(encoded: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment = substring(
                encoded, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
            )
            with_bom = concat(lit(_BYTE_ORDER_MARK), segment)
            return when(end >= start, decode(with_bom, _WIDE_ENCODING))

        return zip_with(
            _running_max_end(spans),
            array_append(spans["start"], length(text)),
            decode_segment,
        )

    return array_compact(let(encode(text, _WIDE_ENCODING), extract_segments))
