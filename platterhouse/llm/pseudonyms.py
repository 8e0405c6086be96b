"""Replacing personal numbers, dates and mail addresses by keyed look-alikes, in SQL functions alone."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from platterhouse.llm.frames import pack_rows, unpack_rows
from platterhouse.llm.words import let

FEISTEL_STEPS = 10

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


@dataclass(frozen=True)
class PiiFormat:
    """One way of writing a value, and how to read it as a row of numerals with mixed radices.

    All but `kind` and `pattern` are SQL over the matched `value` and its array of decimal `digits`.
    `places` gives a (numeral, lowest, radix) for each part that may change, and `written` puts the value
    together again from the array `fresh` of changed numerals.
    """

    kind: str
    pattern: str
    valid: str
    places: str
    written: str


def _numeral_struct_sql(numeral: str, lowest: str | int, radix: str | int) -> str:
    return (
        f"named_struct('numeral', int({numeral}), 'lowest', {lowest}, 'radix', {radix})"
    )


def _decimal_numerals_sql(digits: str) -> str:
    return f"transform({digits}, digit -> {_numeral_struct_sql('digit', 0, 10)})"


def _replace_digits_sql(digits: str) -> str:
    """The value with its spaces and signs, but other digits."""
    parts = f"zip_with(split(value, '[0-9]'), {digits}, (gap, digit) -> concat_ws('', gap, string(digit)))"
    return f"concat_ws('', {parts})"


def _luhn_check_digit_sql(body: str) -> str:
    weighted = f"transform(reverse({body}), (digit, at) -> if(at % 2 = 0, 2 * digit % 10 + int(digit > 4), digit))"
    return f"pmod(-aggregate({weighted}, 0, (total, more) -> total + more), 10)"


def _iban_remainder_sql(iban: str) -> str:
    symbols = (
        f"regexp_extract_all(concat(substr({iban}, 5), left({iban}, 4)), '[A-Z0-9]', 0)"
    )
    return f"aggregate({symbols}, 0, (rest, symbol) -> int(concat(string(rest), conv(symbol, 36, 10))) % 97)"


def _make_date_format(pattern: str, layout: str) -> PiiFormat:
    """The 73,049 = 17 * 4,297 days from 1900 to 2099, as two numerals."""
    day = f"datediff(date(try_to_timestamp(value, '{layout}')), DATE'1900-01-01')"
    return PiiFormat(
        "date",
        pattern.replace("YEAR", r"(?:19|20)\d\d"),
        f"{day} IS NOT NULL",
        f"array({_numeral_struct_sql(f'{day} div 4297', 0, 17)}, {_numeral_struct_sql(f'{day} % 4297', 0, 4297)})",
        f"date_format(date_add(DATE'1900-01-01', fresh[0] * 4297 + fresh[1]), '{layout}')",
    )


_CHARS_BEFORE_TLD = r"split(regexp_replace(value, r'\.[^.]+$', ''), '')"

EMAIL = PiiFormat(
    "email",
    r"[\p{L}\d._%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}+\.){1,9}[A-Za-z]{2,24}",
    "true",
    f"""transform({_CHARS_BEFORE_TLD}, symbol -> CASE
        WHEN symbol RLIKE '[A-Za-z]' THEN {_numeral_struct_sql("ascii(lower(symbol))", ord("a"), 26)}
        WHEN symbol RLIKE '[0-9]' THEN {_numeral_struct_sql("ascii(symbol)", ord("0"), 10)}
        ELSE {_numeral_struct_sql("0", 0, 1)} END)""",
    f"""concat(concat_ws('', zip_with({_CHARS_BEFORE_TLD}, fresh, (symbol, code) -> CASE
        WHEN code = 0 THEN symbol WHEN symbol RLIKE '[A-Z]' THEN upper(chr(code)) ELSE chr(code) END)),
        '.', substring_index(value, '.', -1))""",
)
CARD = PiiFormat(
    "card",
    r"\d{4}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    f"element_at(digits, -1) = {_luhn_check_digit_sql('slice(digits, 1, size(digits) - 1)')}",
    _decimal_numerals_sql("slice(digits, 2, size(digits) - 2)"),
    let(
        "body",
        "concat(slice(digits, 1, 1), fresh)",
        _replace_digits_sql(f"concat(body, array({_luhn_check_digit_sql('body')}))"),
    ),
)
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    f"{_iban_remainder_sql('value')} = 1",
    _decimal_numerals_sql("slice(digits, 3, 30)"),
    let(
        "draft",
        _replace_digits_sql("concat(array(0, 0), fresh)"),
        f"overlay(draft, lpad(string(98 - {_iban_remainder_sql('draft')}), 2, '0'), 3)",
    ),
)
# Areas run from 1 to 899 without 666, and neither the group nor the serial number is zero.
SOCIAL_SECURITY = PiiFormat(
    "ssn",
    r"\d{3}-\d{2}-\d{4}",
    "NOT value RLIKE '^(000|666|9)|-00-|0000$'",
    f"""array({_numeral_struct_sql("int(left(value, 3)) - int(value > '666')", 1, 898)},
        {_numeral_struct_sql("substr(value, 5, 2)", 1, 99)}, {_numeral_struct_sql("right(value, 4)", 1, 9999)})""",
    "format_string('%03d-%02d-%04d', fresh[0] + int(fresh[0] >= 666), fresh[1], fresh[2])",
)
# Area and exchange codes can be dialled if they start with 2 to 9. A pseudonym's can if the original's can.
NORTH_AMERICAN_PHONE = PiiFormat(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
    "true",
    f"""transform(slice(digits, -10, 10), (digit, at) -> CASE
        WHEN at NOT IN (0, 3) THEN {_numeral_struct_sql("digit", 0, 10)}
        WHEN digit >= 2 THEN {_numeral_struct_sql("digit", 2, 8)} ELSE {_numeral_struct_sql("digit", 0, 2)} END)""",
    _replace_digits_sql("concat(slice(digits, 1, size(digits) - 10), fresh)"),
)
INTERNATIONAL_PHONE = PiiFormat(
    "phone",
    r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}",
    "true",
    _decimal_numerals_sql("slice(digits, 3, 13)"),
    _replace_digits_sql("concat(slice(digits, 1, 2), fresh)"),
)
# Every octet keeps its number of digits.
IP_ADDRESS = PiiFormat(
    "ip",
    r"\d{1,3}(?:\.\d{1,3}){3}",
    "forall(split(value, '[.]'), octet -> int(octet) <= 255 AND octet = string(int(octet)))",
    f"""transform(split(value, '[.]'), octet ->
        {_numeral_struct_sql("octet", "array(0, 10, 100)[length(octet) - 1]", "array(10, 90, 156)[length(octet) - 1]")})""",
    "concat_ws('.', cast(fresh AS array<string>))",
)

FORMATS = (
    EMAIL,
    CARD,
    IBAN,
    SOCIAL_SECURITY,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    IP_ADDRESS,
    _make_date_format(r"YEAR-\d\d-\d\d", "yyyy-MM-dd"),
    _make_date_format(r"\d\d\.\d\d\.YEAR", "dd.MM.yyyy"),
    _make_date_format(r"(?:0\d|1[0-2])/\d\d/YEAR", "MM/dd/yyyy"),
    _make_date_format(r"\d\d/\d\d/YEAR", "dd/MM/yyyy"),
    _make_date_format(rf"(?:{MONTHS}) \d\d?, YEAR", "MMMM d, yyyy"),
    _make_date_format(rf"\d\d? (?:{MONTHS}) YEAR", "d MMMM yyyy"),
)

# A value is no part of a longer word or number, though a time may follow a date.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\d])(?<!\d\.)"
    + f"(?:{'|'.join(each.pattern for each in FORMATS)})"
    + r"(?:(?=T\d\d:)|(?![\p{L}\d]|\.\d))"
)


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Replace the personal values in `text`, and add `n_pseudonyms` and their `pseudonym_kinds`, in text order.

    Card numbers, IBANs, social security and phone numbers, IPv4 addresses, dates and mail addresses are
    validated, then permuted within their format by a Feistel network whose steps are SHA-256 under
    `secret`. Check digits are computed anew, so a pseudonym is valid too. Equal values get equal
    pseudonyms in every document and run, however they are punctuated, and different values get different
    ones. No table of values is kept, and nothing is shuffled. A date with slashes is read month first
    where it can be.

    Whoever has the secret can undo the change. So can whoever reads the query plan, which holds its hash:
    guard event logs like the secret.

    Values that fail validation and all other text stay as they are, whatever the length. A null text stays
    null with no pseudonyms. Repeated rows stay repeated, no rows give no rows, and input columns with the
    names of the results are replaced.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    key = hashlib.sha256(secret.encode()).hexdigest()
    found = f"if(text RLIKE '[0-9@]', regexp_extract_all(text, r'{_CANDIDATE_PATTERN}', 0), array())"
    swaps = expr(f"transform({found}, value -> {_pseudonym_sql(key)})")
    work = pack_rows(docs, text=col("text")).withColumn("swaps", swaps)
    rewritten = f"zip_with(split(text, r'{_CANDIDATE_PATTERN}'), swaps, (gap, swap) -> concat_ws('', gap, swap.text))"
    work = work.select(
        col("row")
        .withField(
            "text", expr(f"if(size(swaps) = 0, text, concat_ws('', {rewritten}))")
        )
        .alias("row"),
        expr("bigint(size(array_compact(swaps.kind))) AS n_pseudonyms"),
        expr("array_compact(swaps.kind) AS pseudonym_kinds"),
    )
    return unpack_rows(work, "n_pseudonyms", "pseudonym_kinds")


def _pseudonym_sql(key: str) -> str:
    """The (kind, text) that takes the place of `value`. The kind is null if the value is not valid."""

    def by_format(part: Callable[[PiiFormat], str]) -> str:
        return f"CASE form {' '.join(f'WHEN {number} THEN {part(each)}' for number, each in enumerate(FORMATS))} END"

    recognised = " ".join(
        f"WHEN value RLIKE r'^(?:{each.pattern})$' THEN {at}"
        for at, each in enumerate(FORMATS)
    )
    fresh = let("places", by_format(lambda each: each.places), _feistel_sql(key))
    text = let("fresh", fresh, by_format(lambda each: each.written))
    changed = let(
        "kind",
        by_format(lambda each: f"'{each.kind}'"),
        f"named_struct('kind', kind, 'text', {text})",
    )
    swap = f"if({by_format(lambda each: each.valid)}, {changed}, named_struct('kind', string(NULL), 'text', value))"
    digits = "cast(regexp_extract_all(value, '[0-9]', 0) AS array<int>)"
    return let("form", f"CASE {recognised} END", let("digits", digits, swap))


def _feistel_sql(key: str) -> str:
    """The numerals of `places`, permuted. The halves of the network are the even and the odd places.

    Each step adds to one half, place by place and within each radix, a keyed hash of the other half.
    Subtracting would undo it, so the whole is a permutation for any radices and any length.
    """
    other_half = "concat_ws(',', transform(state, (numeral, at) -> if(at % 2 = step % 2, '', string(numeral))))"
    shift = "bigint(conv(left(sha2(concat(seed, string(at)), 256), 15), 16, 10))"
    shifted = f"int((numeral + {shift}) % places[at].radix)"
    added = (
        f"transform(state, (numeral, at) -> if(at % 2 = step % 2, {shifted}, numeral))"
    )
    step = let(
        "seed",
        f"sha2(concat_ws('|', '{key}', kind, string(step), {other_half}), 256)",
        added,
    )
    return f"""aggregate(
        sequence(1, {FEISTEL_STEPS}),
        transform(places, place -> place.numeral - place.lowest),
        (state, step) -> {step},
        state -> zip_with(state, places, (numeral, place) -> numeral + place.lowest))"""
