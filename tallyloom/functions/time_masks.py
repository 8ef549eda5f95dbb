"""Format a date, time of day or duration using one section of a spreadsheet number format.

A section is a sequence of *fields*, such as ``yyyy``, ``mm`` or ``[h]``, surrounded by literal text. The
time is rounded once, to the second or to the section's sub-second precision, so a carry propagates
to the minute, day and year. Units that have no field are then truncated.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    concat_ws,
    date_add,
    date_format,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    month,
    monthname,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    struct,
    substring,
    substring_index,
    transform,
    upper,
    when,
    year,
)

from tallyloom.functions.columns import let
from tallyloom.functions.masks import LITERAL, render_literal

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MAX_FRACTION_DIGITS = 6
_FIELD = r"\[(?:h++|m++|s++)\]|y++|m++|d++|h++|s++"
_TOKEN = rf"(?is)({_FIELD})|(?:(?<=s)|(?<=s\]))\.(0{{1,{_MAX_FRACTION_DIGITS}}})|(AM/PM|A/P)|{LITERAL}|."
_FIELDS, _PLACES, _HALF_DAY = 1, 2, 3

# "m" or "mm" means minutes when it follows hours or precedes seconds. The pattern is matched against
# the concatenated fields, with the current field wrapped in angle brackets.
_MINUTES_CONTEXT = r"h\]?<mm?>|<mm?>\[?s"


class _TimeParts(NamedTuple):
    """Microseconds since day zero, microseconds since midnight, the date, and whether to use a 12-hour clock."""

    elapsed: Column
    of_day: Column
    day: Column
    has_half_days: Column


def has_time_fields(section: Column) -> Column:
    """Return whether a section contains any date or time field."""
    return _extract_token_group(_FIELDS, section) != ""


def has_date_fields(section: Column) -> Column:
    """Return whether a section contains a year, day or month name field."""
    return _extract_token_group(_FIELDS, section).rlike("(?i)[yd]|mmm")


def format_time(micros: Column, section: Column, day_zero: Column) -> Column:
    """Format the time ``micros`` microseconds after the start of ``day_zero``. Bracketed fields show total elapsed time.

    Dates outside the years 1 to 9999 return null.
    """

    def render(parsed: Column) -> Column:
        time = _TimeParts(*(parsed[name] for name in _TimeParts._fields))
        segments = transform(
            parsed["tokens"],
            lambda token, index: _format_token(time, token, parsed["fields"], index),
        )
        return _null_if_out_of_range(time, section, array_join(segments, ""))

    parts = (
        part.alias(name)
        for name, part in _to_rounded_time_parts(micros, section, day_zero)
        ._asdict()
        .items()
    )
    tokens = regexp_extract_all(section, lit(_TOKEN), 0).alias("tokens")
    fields = regexp_extract_all(lower(section), lit(_TOKEN), _FIELDS).alias("fields")
    return let(struct(*parts, tokens, fields), render)


def format_time_static(micros: Column, section: str, day_zero: Column) -> Column:
    """Like `format_time`, but for a constant section. It is parsed once, so the expression supports codegen."""
    time = _to_rounded_time_parts(micros, lit(section), day_zero)
    tokens = list(re.finditer(_TOKEN, section))
    fields = [(token[_FIELDS] or "").lower() for token in tokens]

    def render_token(index: int, token: re.Match) -> Column:
        if not token.lastindex:
            return render_literal(lit(token[0]))
        is_minute = re.search(
            _MINUTES_CONTEXT,
            "".join([*fields[:index], f"<{fields[index]}>", *fields[index + 1 :]]),
        )
        return (
            _format_minute
            if is_minute
            else _FORMATTERS_BY_FIRST_CHAR[token[0][0].lower()]
        )(time, lit(token[0]))

    return _null_if_out_of_range(
        time,
        lit(section),
        concat(*(render_token(index, token) for index, token in enumerate(tokens))),
    )


def _extract_token_group(group: int, section: Column) -> Column:
    return regexp_replace(section, _TOKEN, f"${group}")


def _to_rounded_time_parts(
    micros: Column, section: Column, day_zero: Column
) -> _TimeParts:
    rounding_offset = (
        F.pow(10, _MAX_FRACTION_DIGITS - length(_extract_token_group(_PLACES, section)))
        / 2
    )
    elapsed = micros + rounding_offset.cast("long")
    time_of_day = pmod(elapsed, lit(DAY))
    day = date_add(day_zero, _to_whole_units(elapsed - time_of_day, DAY).cast("int"))
    return _TimeParts(
        elapsed, time_of_day, day, _extract_token_group(_HALF_DAY, section) != ""
    )


def _null_if_out_of_range(time: _TimeParts, section: Column, text: Column) -> Column:
    return when(
        time.day.isNotNull()
        & (year(time.day).between(1, 9999) | ~has_date_fields(section)),
        text,
    )


def _format_token(
    time: _TimeParts, token: Column, fields: Column, index: Column
) -> Column:
    before = F.slice(fields, 1, index)
    after = F.slice(fields, index + 2, size(fields))
    is_minute = concat_ws("", before, lit("<"), fields[index], lit(">"), after).rlike(
        _MINUTES_CONTEXT
    )
    first_char = lower(substring(token, 1, 1))
    is_literal = (fields[index] == "") & (
        (length(token) == 1) | ~first_char.isin(".", "a")
    )
    text = when(is_literal, render_literal(token)).when(
        (first_char == "m") & is_minute, _format_minute(time, token)
    )
    for char, formatter in _FORMATTERS_BY_FIRST_CHAR.items():
        text = text.when(first_char == char, formatter(time, token))
    return text


def _format_year(time: _TimeParts, token: Column) -> Column:
    return right(lpad(year(time.day), 4, "0"), when(length(token) > 2, 4).otherwise(2))


def _format_month(time: _TimeParts, token: Column) -> Column:
    month_initial = substring(monthname(time.day), 1, 1)
    return when(length(token) == 5, month_initial).otherwise(
        _format_number_or_name(month(time.day), time, "M", token)
    )


def _format_day(time: _TimeParts, token: Column) -> Column:
    return _format_number_or_name(F.day(time.day), time, "E", token)


def _format_hour(time: _TimeParts, token: Column) -> Column:
    hour = _to_whole_units(time.of_day, HOUR)
    return _pad_two_digits(
        when(time.has_half_days, (hour + 11) % 12 + 1).otherwise(hour), token
    )


def _format_minute(time: _TimeParts, token: Column) -> Column:
    return _pad_two_digits(_to_whole_units(time.of_day % HOUR, MINUTE), token)


def _format_second(time: _TimeParts, token: Column) -> Column:
    return _pad_two_digits(_to_whole_units(time.of_day % MINUTE, SECOND), token)


def _format_subsecond(time: _TimeParts, token: Column) -> Column:
    return left(
        concat(lit("."), lpad(time.of_day % SECOND, _MAX_FRACTION_DIGITS, "0")),
        length(token),
    )


def _format_am_pm(time: _TimeParts, token: Column) -> Column:
    """Format the AM/PM marker. ``AM/PM`` is always uppercase, while ``a/p`` preserves its case."""
    markers = when(length(token) > 3, upper(token)).otherwise(token)
    is_am = time.of_day < DAY // 2
    return when(is_am, substring_index(markers, "/", 1)).otherwise(
        substring_index(markers, "/", -1)
    )


def _format_elapsed(time: _TimeParts, token: Column) -> Column:
    unit_char = lower(substring(token, 2, 1))
    count = _to_whole_units(
        time.elapsed,
        when(unit_char == "h", HOUR).when(unit_char == "m", MINUTE).otherwise(SECOND),
    )
    return lpad(count, greatest(length(count), length(token) - 2), "0")


_FORMATTERS_BY_FIRST_CHAR = {
    "y": _format_year,
    "m": _format_month,
    "d": _format_day,
    "h": _format_hour,
    "s": _format_second,
    ".": _format_subsecond,
    "a": _format_am_pm,
    "[": _format_elapsed,
}


def _format_number_or_name(
    number: Column, time: _TimeParts, pattern_letter: str, token: Column
) -> Column:
    return (
        when(length(token) <= 2, _pad_two_digits(number, token))
        .when(length(token) == 3, date_format(time.day, pattern_letter * 3))
        .otherwise(date_format(time.day, pattern_letter * 4))
    )


def _pad_two_digits(number: Column, token: Column) -> Column:
    return when(length(token) > 1, lpad(number, 2, "0")).otherwise(
        number.cast("string")
    )


def _to_whole_units(micros: Column, unit: Column | int) -> Column:
    return call_function("div", micros, lit(unit))
