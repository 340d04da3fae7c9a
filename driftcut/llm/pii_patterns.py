"""Regex-based PII detectors and helpers for locating their matches in text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
)

from driftcut.llm.expressions import let, prefix_scan

TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of PII.

    Matches of ``pattern`` are kept if they pass ``valid``. Matches with the same ``identity`` refer to the
    same entity. ``hint`` is a cheap prefilter regex: text that matches no detector's hint is skipped.
    """

    kind: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def to_luhn_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_digits = transform(split(reverse(_extract_digits(value)), ""), to_luhn_digit)
    checksum = aggregate(luhn_digits, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The possessive quantifiers and lookbehinds do not change what these patterns match. They prevent
# quadratic backtracking and stack overflows on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card, _extract_digits),
    Detector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", _is_phone, _extract_digits
    ),
)


def build_name_detector(kind: str, names: Sequence[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for the given names, such as people or diagnoses."""
    if not names or not all(names):
        raise ValueError("names must not be empty")
    escaped_names = (
        "".join(rf"\x{{{ord(char):x}}}" for char in name)
        for name in sorted(names, key=len, reverse=True)
    )
    pattern = f"(?<!{TERM_CHAR_PATTERN})(?iu:{'|'.join(escaped_names)})(?!{TERM_CHAR_PATTERN})"
    return Detector(kind, pattern, pattern)


def find_matches(text: Column, pattern: str) -> Column:
    """Return an array of the leftmost non-overlapping matches of ``pattern``.

    Each match has its ``value``, its ``start`` and ``end`` offsets in code points, and the byte offsets
    ``byte_start`` and ``byte_end``.
    """

    def build_match_structs(values: Column, ends: Column, byte_ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                value.alias("value"),
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                (byte_ends[i] - octet_length(value)).alias("byte_start"),
                byte_ends[i].alias("byte_end"),
            ),
        )

    def add_offsets(values: Column, gaps: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                )
            )

        return let(
            values,
            compute_ends(length),
            compute_ends(octet_length),
            body=build_match_structs,
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        split(text, pattern),
        body=add_offsets,
    )


def find_mentions(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the valid matches of all detectors, in ``find_matches`` format plus ``kind`` and ``entity`` fields."""

    def run_detector(detector: Detector) -> Column:
        def label_match(match: Column) -> Column:
            entity = concat(lit(f"{detector.kind}:"), detector.identity(match["value"]))
            return match.withField("kind", lit(detector.kind)).withField(
                "entity", entity
            )

        valid_matches = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.valid(match["value"]),
        )
        return transform(valid_matches, label_match)

    passes_prefilter = text.rlike(
        "|".join(dict.fromkeys(detector.hint for detector in detectors))
    )
    return when(passes_prefilter, concat(*map(run_detector, detectors))).otherwise(
        array()
    )
