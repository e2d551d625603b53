"""Pseudonyms are valid, consistent, distinct and reversible. All personal data is made up for the test."""

import datetime
import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from tests.frames import physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    collect_sorted_rows,
)
from tillcast.llm.pseudonyms import FeistelCipher, pseudonymise, depseudonymise

KEY = "made up for the test"
VALID_PII = {
    "email": ["Jo.Doe+news7@mail.example.com", "abcdef@example.org"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (555) 555-0134", "555-555-0134", "+44 20 7946 0958", "+4930901820"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ipv4": ["192.0.2.17", "203.0.113.255"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
}
INVALID_PII = (
    "4111111111111112, DE88370400440532013000, 666-12-3456, 123-00-4567, 256.1.1.1, 1.2.3.4.5, 01.2.3.4, "
    "2023-02-29, 13/13/2020, 1899-12-31, 0000-00-00, 0.4111111111111111, x4111111111111111, @home, version 2.0"
)


def is_luhn_valid(value):
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def parse_datetime(value):
    date_format = (
        "%Y-%m-%d" if "-" in value else "%m/%d/%Y" if "/" in value else "%d.%m.%Y"
    )
    return datetime.datetime.strptime(value, date_format)


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [
        (kind, value) for kind, examples in VALID_PII.items() for value in examples
    ]
    docs_df = create_documents_df(
        spark, [(n, f"é ({value}).") for n, (_, value) in enumerate(values)]
    )
    rows = pseudonymise(docs_df, KEY).orderBy("doc_id").collect()
    assert [row.pii_kinds for row in rows] == [[kind] for kind, _ in values]
    return {value: row.text[3:-2] for (_, value), row in zip(values, rows)}


def test_replaces_every_value_and_preserves_format(pseudonyms):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )
    assert all(
        is_luhn_valid(pseudonyms[card]) and pseudonyms[card][0] == card[0]
        for card in VALID_PII["card"]
    )
    assert all(
        ipaddress.ip_address(pseudonyms[address]) for address in VALID_PII["ipv4"]
    )
    assert all(
        1900 <= parse_datetime(pseudonyms[date]).year <= 2099
        for date in VALID_PII["date"]
    )
    for iban in (pseudonyms[value].replace(" ", "") for value in VALID_PII["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == pseudonyms["4111 1111 1111 1111"].replace(
        " ", ""
    )
    assert (
        len({parse_datetime(pseudonyms[date]) for date in VALID_PII["date"][:3]}) == 1
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (555) 555-0134"]) == "1" + pseudonyms[
        "555-555-0134"
    ].replace("-", "")


def test_slash_separated_dates_stay_valid_and_unique_in_each_field_order(spark):
    dates = [
        datetime.date(1980, 1, 1) + datetime.timedelta(offset) for offset in range(366)
    ]
    dates += [datetime.date(year, 2, 29) for year in range(1904, 2100, 4)]
    dates += [datetime.date(1900, 1, 13), datetime.date(2099, 12, 31)]
    format_by_value = {
        date.strftime(date_format): date_format
        for date_format in ("%Y/%m/%d", "%d/%m/%Y", "%m/%d/%Y")
        for date in dates
    }
    invalid_dates = (
        "29/02/1900 29/02/1981 29/02/2100 31/04/1980 25/12/1899 25/13/1980 1981/02/29"
    )
    rows = [(1, " ".join(format_by_value)), (2, invalid_dates)]
    pseudonymised_rows = collect_sorted_rows(
        pseudonymise(create_documents_df(spark, rows), KEY), "doc_id", "text"
    )
    replacements = dict(
        zip(format_by_value, pseudonymised_rows[0][1].split(), strict=True)
    )
    assert all(
        1900 <= datetime.datetime.strptime(new, format_by_value[old]).year <= 2099
        for old, new in replacements.items()
    )
    assert (
        len(set(replacements.values())) == len(replacements)
        and sum(old == new for old, new in replacements.items()) < 5
    )
    assert (
        pseudonymised_rows[1] == rows[1]
        and collect_sorted_rows(
            depseudonymise(create_documents_df(spark, pseudonymised_rows), KEY),
            "doc_id",
            "text",
        )
        == rows
    )


def test_leaves_invalid_values_unchanged(spark):
    assert collect_sorted_rows(
        pseudonymise(create_documents_df(spark, [(1, INVALID_PII)]), KEY),
        "text",
        "pii_kinds",
    ) == [(INVALID_PII, [])]


def test_feistel_cipher_is_a_key_dependent_permutation(spark):
    symbols = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)
    )
    encrypted_cols = [
        FeistelCipher(key)(symbols, F.lit([7, 10, 3])) for key in (KEY, "another key")
    ]
    rows = spark.range(210).select(symbols, *encrypted_cols).collect()
    plaintexts, ciphertexts, other_key_ciphertexts = (
        [tuple(row[column]) for row in rows] for column in range(3)
    )
    assert sorted(ciphertexts) == sorted(plaintexts)
    assert sum(a == b for a, b in zip(ciphertexts, other_key_ciphertexts)) < 8


def test_round_trip_restores_all_texts_including_edge_cases(spark):
    all_pii_text = "; ".join(
        value for examples in VALID_PII.values() for value in examples
    )
    numeric_pii_text = " ".join(
        f"{n:03}-{n % 99 + 1:02}-{n * 11:04} 10.{n % 256}.7.1 19{n % 100:02}-03-04T10:00"
        for n in range(1, 900)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, all_pii_text),
        (None, f"{LONG_TEXT} {all_pii_text}"),
        (2, INVALID_PII),
        (3, numeric_pii_text),
    ]
    pseudonymised_df = pseudonymise(create_documents_df(spark, rows, "pii_kinds"), KEY)
    pseudonymised_rows = collect_sorted_rows(pseudonymised_df, "doc_id", "text")
    assert "Python" not in physical_plan(pseudonymised_df)
    assert set(pseudonymised_rows) & set(rows) == {*EDGE_CASE_ROWS, (2, INVALID_PII)}
    assert collect_sorted_rows(
        depseudonymise(create_documents_df(spark, pseudonymised_rows), KEY),
        "doc_id",
        "text",
    ) == sort_rows(rows)


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert pseudonymise(create_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise(create_documents_df(spark, []), "")
