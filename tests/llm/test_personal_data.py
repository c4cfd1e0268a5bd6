"""Tests that pseudonymization preserves format, validity and linkability. All PII is synthetic."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderlake.llm import jobs
from orderlake.llm.feistel import Feistel
from orderlake.llm.personal_data import pseudonymize
from tests.helpers import get_executed_plan, collect_as_dict, collect_rows
from tests.llm.corpora import documents, create_df

VALID_PII = {
    "ana.peña+7@mail.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "192.0.2.17": "ip_address",
    "2001:db8::8a2e:370:7334": "ip_address",
    "078-05-1120": "social_security",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "February 29, 2024": "date",
    "29 February 2024": "date",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
}
PII_LOOKALIKES = [
    *(
        "4111111111111112",
        "GB83WEST12345698765432",
        "192.0.2.256",
        "1.2.3.4.5",
        "666-05-1120",
    ),
    *("078-00-1120", "2023-02-29", "1899-12-31", "x4111111111111111", "version 2.0."),
    *(
        "a@b",
        "12345",
        "2001:1:2:3:4::5:6:7:8",
        "12:30:45",
        "dead::beef",
        "2014 2015 2016 2029",
    ),
]


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def rewrite_texts(spark, texts, key="made-up key", inverse=False) -> list:
    docs_df = pseudonymize(documents(spark, list(enumerate(texts))), key, inverse)
    return sorted(docs_df.collect())


@pytest.fixture(scope="module")
def results(spark) -> dict:
    values = [*VALID_PII, *PII_LOOKALIKES]
    return dict(
        zip(
            values,
            rewrite_texts(spark, [f"🌿 ({value})." for value in values]),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def new(results) -> dict:
    return {value: row.text[3:-2] for value, row in results.items()}


def test_feistel_network_is_an_invertible_permutation(spark):
    domain = list(product(range(3), range(10), range(7)))
    radices = F.lit([3, 10, 7])
    df = create_df(spark, [(list(symbols),) for symbols in domain], "plain array<int>")
    df = df.withColumn("image", Feistel("k").permute(F.col("plain"), radices, "t"))
    decrypted_col = Feistel("k", inverse=True).permute(F.col("image"), radices, "t")
    rows = list(collect_rows(df.withColumn("back", decrypted_col)))
    assert sorted(ciphertext for _, ciphertext, _ in rows) == domain
    assert all(plaintext == decrypted for plaintext, _, decrypted in rows)
    assert sum(plaintext == ciphertext for plaintext, ciphertext, _ in rows) < 6


def test_replaces_valid_pii_and_ignores_lookalikes(results, new):
    for value, pii_type in VALID_PII.items():
        assert results[value].personal_data == [(pii_type, 3, len(value))]
        assert new[value] != value
    for value in PII_LOOKALIKES:
        assert (new[value], results[value].personal_data) == (value, [])


def test_pseudonyms_are_valid_and_preserve_format(new):
    def get_format_mask(value):
        return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "9", value))

    for value, pii_type in VALID_PII.items():
        if pii_type != "ip_address" and "February" not in value:
            assert get_format_mask(new[value]) == get_format_mask(value)
        assert pii_type != "card" or passes_luhn(new[value])
    iban = new["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(new["192.0.2.17"]).version == 4


def test_pseudonyms_are_consistent_across_formats(new):
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert (
        new["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
        == new["GB82WEST12345698765432"]
    )
    assert re.findall(r"\d+", new["+1 (202) 555-0143"]) == [
        "1",
        *new["202.555.0143"].split("."),
    ]
    date_formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y")
    assert (
        len(
            {
                datetime.strptime(new[f"{date(2024, 2, 29):{fmt}}"], fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_detects_pii_regardless_of_adjacent_text(spark):
    cases = {
        "pay {} EUR now": ["ES91 2100 0418 4502 0005 1332"],
        "{} BIC GKCCBEBB": ["BE68539007547034"],
        "to {}.": ["AO06 0044 0000 6729 5030 1010 2"],
        "in 2024 {} was used": ["4111 1111 1111 1111"],
        "ref AB12 {} ok": ["4111 1111 1111 1111"],
        "call {} {} up": ["+49 30 1234567", "192.168.10.20"],
        "{} {}": ["+49 30 1234567", "2021-03-04"],
    }
    texts = [template.format(*values) for template, values in cases.items()]
    for text, values, row in zip(
        texts, cases.values(), rewrite_texts(spark, texts), strict=True
    ):
        assert [
            text[start : start + length] for _, start, length in row.personal_data
        ] == values


def test_ipv6_pseudonym_is_consistent_across_notations(spark):
    address = ip_address("2001:db8::8a2e:370:7334")
    compressed, exploded = rewrite_texts(
        spark, [str(address), address.exploded.upper()]
    )
    assert ip_address(compressed.text) == ip_address(exploded.text) != address


def test_pseudonymization_is_key_dependent_and_reversible(spark, new):
    dates = [
        str(date(1900, 1, 1) + timedelta(n)) for n in (*range(0, 73_049, 400), 73_048)
    ]
    text = " and ".join(
        [*VALID_PII, *PII_LOOKALIKES, *dates, "667-01-0001", "899-99-9999"]
    )
    (result,) = rewrite_texts(spark, [text], "another key")
    assert all(
        pseudonym not in (value, new[value])
        for value, pseudonym in zip(VALID_PII, result.text.split(" and "))
    )
    assert [text[start : start + length] for _, start, length in result.personal_data][
        :-2
    ] == [*VALID_PII, *dates]
    assert (
        rewrite_texts(spark, [result.text], "another key", inverse=True)[0].text == text
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, new):
    card = "4111111111111111"
    long_text = "9" * 200_000 + "a." * 100_000
    rows = [(1, None), (2, ""), (None, card), (None, card), (3, f"{long_text} {card}")]
    result_df = pseudonymize(
        documents(spark, rows, "personal_data", "row"), "made-up key"
    )
    assert collect_rows(
        result_df.select("doc_id", "text", F.size("personal_data"), "row")
    ) == Counter(
        (doc_id, text and text.replace(card, new[card]), int(bool(text)), "clash")
        for doc_id, text in rows
    )
    assert pseudonymize(documents(spark, []), "made-up key").isEmpty()


def test_replaces_only_pii_in_sample_without_python_udfs_or_shuffle(spark, sample):
    result_df = jobs.pseudonymize_documents(spark, sample)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    original_texts = collect_as_dict(
        jobs.read_table(spark, sample, "documents"), "doc_id", "text"
    )
    contact_pattern = re.compile(r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+")
    for doc_id, text in collect_as_dict(result_df, "doc_id", "text").items():
        cards = filter(passes_luhn, re.findall(r"\b\d{16}\b", original_texts[doc_id]))
        pii_values = [*contact_pattern.findall(original_texts[doc_id]), *cards]
        assert not any(value in text for value in pii_values)
        assert pii_values or text == original_texts[doc_id]
