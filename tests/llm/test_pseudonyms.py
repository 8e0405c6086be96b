"""Test that pseudonymization preserves format and validity, maps equal values consistently and has no collisions.

All PII and secrets in this module are synthetic.
"""

import re
from datetime import date, datetime, timedelta

from pyspark.sql.functions import lit

from platterhouse.llm.pseudonyms import pseudonymize
from platterhouse.operators.rows import create_small_df
from tests.llm import plain

PII_SAMPLES = {
    "4111111111111111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "667-05-1120": "ssn",
    "+1 (212) 555-0187": "phone",
    "+49 30 901820": "phone",
    "192.0.2.44": "ip",
    "Jo.Doe7@mail.example.com": "email",
    "2000-02-29": "date",
    "31.12.1999": "date",
    "12/31/1999": "date",
    "31/12/1999": "date",
}


def hidden(spark, texts, secret="test secret"):
    return pseudonymize(
        create_small_df(spark, [(text,) for text in texts], "text string"), secret
    ).collect()


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def test_replaces_each_pii_type_preserving_format_and_validity(spark):
    rows = hidden(spark, [f"({value})." for value in PII_SAMPLES])
    second_pass_rows = hidden(spark, [row.text for row in rows])
    for (value, pii_type), row, second_pass_row in zip(
        PII_SAMPLES.items(), rows, second_pass_rows, strict=True
    ):
        assert row.pseudonym_kinds == second_pass_row.pseudonym_kinds == [pii_type]
        assert value not in row.text and shape(row.text) == shape(f"({value}).")
    card = rows[0].text[1:-2]
    iban = rows[3].text[1:-2]
    assert (
        sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card))
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_equal_values_map_consistently_across_formats(spark):
    texts = [
        "4111111111111111",
        "a 4111-1111-1111-1111",
        "+1 (212) 555-0187",
        "212.555.0187",
    ]
    rows = hidden(spark, [*texts, "1999-12-31T10:00", "December 31, 1999"])
    digits = [re.sub(r"\D", "", row.text) for row in rows]
    assert digits[0] == digits[1] and digits[2] == f"1{digits[3]}"
    assert datetime.fromisoformat(rows[4].text) == datetime.strptime(
        rows[5].text, "%B %d, %Y"
    ).replace(hour=10)
    assert hidden(spark, texts[:1], "another secret")[0].text != rows[0].text


def test_mapping_is_a_permutation_within_a_format(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    pseudonyms = [row.text for row in hidden(spark, addresses)]
    assert sorted(pseudonyms) == addresses
    assert sum(map(str.__eq__, pseudonyms, addresses)) < 10
    dates = [
        str(date(1900, 1, 1) + timedelta(offset)) for offset in range(0, 73_049, 92)
    ]
    assert len({date.fromisoformat(row.text) for row in hidden(spark, dates)}) == len(
        dates
    )


def test_invalid_values_and_non_pii_text_are_unchanged(spark):
    texts = [
        None,
        "",
        "4111111111111112",
        "300.1.1.1 1.2.3.4.5 01.2.3.4",
        "2023-02-29 2023-13-01 00/00/2000",
    ]
    texts += [
        "666-12-3456",
        "version 2.0 @ 3.14159265358979",
        "x4111111111111111",
        "DE00370400440532013000",
    ]
    texts += ["9" * 100_000, "a@" * 50_000]
    assert hidden(spark, texts) == [(text, 0, []) for text in texts]


def test_detects_adjacent_values_at_end_of_long_text(spark):
    long_text = plain.random_text(0, 100_000)
    [row] = hidden(
        spark, [f"{long_text} +1 (212) 555-0187 4111111111111111 192.0.2.44"]
    )
    assert row.text.startswith(long_text) and row.pseudonym_kinds == [
        "phone",
        "card",
        "ip",
    ]


def test_handles_duplicates_column_name_collisions_and_empty_input(spark):
    docs = create_small_df(
        spark, [(None, "192.0.2.44")] * 2, "doc_id bigint, text string"
    )
    docs = docs.withColumns(
        dict.fromkeys(["value", "swaps", "row", "n_pseudonyms"], lit("mine"))
    )
    first, second = pseudonymize(docs, "test secret").collect()
    assert first == second and first[2:] == ("mine", "mine", "mine", 1, ["ip"])
    assert pseudonymize(docs.limit(0), "test secret").collect() == []
